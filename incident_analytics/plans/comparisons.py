"""Fair comparisons: areas by the crimes they have to solve, crimes by the wealth
of the places where they happen, and reports by who may have committed them."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions import (
    is_closed, parse_report_date, point_filter, report_year, tokenize,
)
from incident_analytics.operators import count_by
from incident_analytics.operators.components import connected_components
from incident_analytics.operators.joins import join_frequent
from incident_analytics.operators.nearby import cubes_within
from incident_analytics.operators.report_links import link_reports
from incident_analytics.plans.incidents import latest_report_versions
from incident_analytics.plans.income import incident_rates_by_zip
from incident_analytics.sources.tables import (
    census_table, crime_reports, income_table, report_zip_codes,
)


def closure_odds_by_area(crimes: DataFrame) -> DataFrame:
    """Per area: cases, their closed share, and how the odds of a case being
    closed compare with the average area for the same crimes and years.

    A logistic regression with an effect per area, crime code and report year,
    each held near zero by a ridge penalty.  It runs on the counts of closed and
    open cases per combination, so its cost doesn't grow with the reports.
    Where all cases are closed, or none, every ratio is 1.
    """
    effects = ["area", "crm_cd", "year"]
    cells = (crimes.select("area", "crm_cd", report_year("date_rptd").alias("year"), is_closed("status").alias("closed"))
             .where(F.col("area").isNotNull() & F.col("crm_cd").isNotNull() & F.col("year").isNotNull())
             .groupBy(*effects, F.col("closed").cast("double").alias("closed")).agg(F.count(F.lit(1)).cast("double").alias("n"))
             .persist())
    areas = cells.groupBy(F.col("area").alias("area_id")).agg(
        F.sum("n").cast("long").alias("cases"), (F.sum(F.col("n") * F.col("closed")) / F.sum("n")).alias("closed_rate"))
    total, closed = cells.agg(F.sum("n"), F.sum(F.col("n") * F.col("closed"))).first()
    if not total or closed in (0, total):
        return areas.withColumn("odds_ratio", F.lit(1.0))
    numbered = StringIndexer(inputCols=effects, outputCols=[f"{e}_at" for e in effects]).fit(cells)
    coded = numbered.transform(cells)
    flags = OneHotEncoder(inputCols=[f"{e}_at" for e in effects], outputCols=[f"{e}_is" for e in effects],
                          dropLast=False).fit(coded).transform(coded)
    rows = VectorAssembler(inputCols=[f"{e}_is" for e in effects], outputCol="features").transform(flags)
    # The loss is a mean over all cases, so the penalty is divided by them too.
    model = LogisticRegression(labelCol="closed", weightCol="n", regParam=1 / total, standardization=False,
                               tol=1e-10, maxIter=500).fit(rows)
    names = numbered.labelsArray[0]
    ratios = crimes.sparkSession.createDataFrame(
        [(int(name), math.exp(effect)) for name, effect in zip(names, model.coefficients.toArray().tolist())],
        "area_id int, odds_ratio double")
    return areas.join(ratios, "area_id")


def _mean_rank(value: str, *partition: str):
    """The rank of a value from the least on; equal values share their mean rank."""
    group = Window.partitionBy(*partition)
    return F.rank().over(group.orderBy(value)) + (F.count(F.lit(1)).over(Window.partitionBy(*partition, value)) - 1) / 2


def crime_income_correlation(crimes: DataFrame, report_zips: DataFrame, census: DataFrame,
                             income: DataFrame) -> DataFrame:
    """Per crime code: its reports in ZIP codes of known income, and Spearman's
    rank correlation between a ZIP code's reports per resident and its income
    per person.  Negative means commoner where people are poorer.

    ``crimes`` has ``source_file``; the current version of each report counts.
    ZIP codes without a report of the code share the lowest rank.  They aren't
    listed: their part of each sum follows from their number.
    """
    current = latest_report_versions(crimes).select("dr_no", F.col("crm_cd").alias("crime_code")).where(
        F.col("crime_code").isNotNull())
    per_person = F.col("income_per_person")
    zips = incident_rates_by_zip(crimes.limit(0), report_zips, census, income).where(
        (F.col("residents") > 0) & per_person.isNotNull() & ~F.isnan(per_person) & (F.abs(per_person) < float("inf")))
    zips = zips.withColumn("income_rank", _mean_rank("income_per_person")).select("zip_code", "residents", "income_rank")
    n_zips, squares = zips.agg(F.count(F.lit(1)), F.sum(F.col("income_rank") ** 2)).first()
    placed = report_zips.where(F.col("zip_code").isNotNull()).select("dr_no", "zip_code").distinct()
    rates = count_by(current.join(placed, "dr_no").join(zips, "zip_code"), "crime_code", "zip_code", "residents",
                     "income_rank", name="incidents").withColumn("rate", F.col("incidents") / F.col("residents"))
    without = F.lit(n_zips) - F.count(F.lit(1)).over(Window.partitionBy("crime_code"))
    ranked = rates.select("crime_code", "incidents", "income_rank", without.alias("without"),
                          (_mean_rank("rate", "crime_code") + without).alias("rate_rank"))
    mean = (n_zips + 1) / 2
    least = (F.first("without") + 1) / 2
    both = F.sum(F.col("rate_rank") * F.col("income_rank")) + least * (n_zips * mean - F.sum("income_rank"))
    rate_squares = F.sum(F.col("rate_rank") ** 2) + F.first("without") * least * least
    sums = ranked.groupBy("crime_code").agg(
        F.sum("incidents").alias("incidents"), (both - n_zips * mean ** 2).alias("both"),
        ((rate_squares - n_zips * mean ** 2) * ((squares or 0.0) - n_zips * mean ** 2)).alias("spread"))
    return current.select("crime_code").distinct().join(sums, "crime_code", "left").select(
        "crime_code", F.coalesce("incidents", F.lit(0)).alias("incidents"),
        F.when(F.col("spread") > 0, F.col("both") / F.sqrt("spread")).alias("income_correlation"))


def linked_crime_series(crimes: DataFrame, within_km: float = 2.0, within_days: int = 30) -> DataFrame:
    """Reports that probably have the same offender: ``dr_no, series_id,
    series_reports, crime_code``.

    Reports are linked if they have the crime code and two MO codes in common and
    lie within ``within_days`` and ``within_km``; links of links form a series,
    named by its least report number.  ``crimes`` has ``source_file``; the
    current version of each report counts.

    Reports are shuffled whole, to blocks of space and time in which every two
    near ones meet.  Each block links its own; reports in several blocks tie
    the parts of a series together.
    """
    codes = F.sort_array(F.array_distinct(tokenize("mocodes")))
    day, crime = F.unix_date(parse_report_date("date_occ")), F.col("crm_cd")
    infinite = float("inf")
    reports = latest_report_versions(crimes).where(
        F.col("dr_no").isNotNull() & crime.isNotNull() & point_filter("lat", "lon")
        & (F.col("lat") < infinite) & (F.col("lon") > -infinite)).select(
        "dr_no", "crm_cd", "lat", "lon", day.alias("day"), codes.alias("codes")).where(
        F.col("day").isNotNull() & (F.size("codes") >= 2))
    # Two near reports both reach the point half-way between them, and its block.
    period = 6 * within_days + 1
    first, last = (F.floor((F.col("day") + F.lit(shift)) / period) for shift in (-within_days / 2, within_days / 2))
    blocks = reports.withColumn("codes", F.array_join("codes", " ")).select(
        "*", F.explode(F.sequence(first, last)).alias("period")).select("*", F.explode(cubes_within(
            F.col("lat"), F.col("lon"), F.lit(within_km / 2), F.lit(10 * within_km))).alias("cube"))

    def link(block: pa.Table) -> pa.Table:
        return link_reports(block, within_km, within_days)

    parts = blocks.groupBy("cube", "period", (crime % 8).alias("crimes")).applyInArrow(
        link, "dr_no long, crime_code int, part long")
    least = F.min("part")
    members = parts.groupBy("dr_no", "crime_code").agg(
        least.alias("part"), F.array_remove(F.collect_set("part"), least).alias("others")).persist()
    ties = connected_components(members.select(F.col("part").alias("a"), F.explode("others").alias("b")))
    sizes = count_by(members, "part", name="n").join(ties.withColumnRenamed("node", "part"), "part", "left").select(
        "part", "n", F.coalesce("root", "part").alias("series_id"))
    series = sizes.join(sizes.groupBy("series_id").agg(F.sum("n").alias("series_reports")), "series_id")
    return join_frequent(members.select("dr_no", "crime_code", "part"), series, ["part"], "n").select(
        "dr_no", "series_id", "series_reports", "crime_code")


def run_closure_odds_by_area(spark: SparkSession, root: str) -> DataFrame:
    return closure_odds_by_area(crime_reports(spark, root))


def run_crime_income_correlation(spark: SparkSession, root: str) -> DataFrame:
    return crime_income_correlation(crime_reports(spark, root, with_source=True), report_zip_codes(spark, root),
                                    census_table(spark, root), income_table(spark, root))


def run_linked_crime_series(spark: SparkSession, root: str) -> DataFrame:
    return linked_crime_series(crime_reports(spark, root, with_source=True))
