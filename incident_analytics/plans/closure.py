"""Closed-case shares per report year and area, and the top areas per year.

Plan shape: one scan of both files, a partial and final aggregation by
(year, area name), then a window over that small aggregate.  With a literal
k the window is preceded by ``WindowGroupLimit``, which keeps only k rows
per year on each partition before the window's shuffle.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions import is_closed, loose_year, report_year, strip_text
from incident_analytics.functions.numbers import round_half_up
from incident_analytics.operators import (
    previous_step_value, rank_within, rate_by, top_k_per_group,
)
from incident_analytics.schemas import CRIMES_NEW, CRIMES_OLD
from incident_analytics.sources.files import query_views
from incident_analytics.sources.tables import crime_reports, read_source


def closure_rates_by_area_year(crimes: DataFrame, null_is_closed: bool = False) -> DataFrame:
    """Total, closed and closed share of cases per (report year, area name)."""
    base = crimes.select(report_year("date_rptd").alias("year"), "area_name",
                         is_closed("status", null_is_closed=null_is_closed).alias("closed"))
    return rate_by(base, ["year", "area_name"], "closed", total="total_cases",
                   matched="closed_cases", rate="closed_rate")


def _rank_order():
    return [F.col("closed_rate").desc(), F.col("area_name").asc_nulls_first()]


def top_closure_areas(crimes: DataFrame, k: int = 3) -> DataFrame:
    """For each report year the ``k`` area names with the highest closed share.

    Ties go to the alphabetically first name, so at most ``k`` rows per year.
    """
    rates = closure_rates_by_area_year(crimes)
    return (top_k_per_group(rates, ["year"], _rank_order(), k)
            .select("year", "area_name", "closed_rate", "rank")
            .orderBy(F.col("year").asc_nulls_first(), F.col("rank")))


def closure_rank_all_areas(crimes: DataFrame) -> DataFrame:
    """Every area name ranked within its report year by closed share."""
    return (rank_within(closure_rates_by_area_year(crimes), ["year"], _rank_order())
            .select("year", "area_name", "closed_rate", "rank"))


def top_closure_areas_lenient(crimes: DataFrame, k: int = 3, digits: int = 5) -> DataFrame:
    """Top areas per year under row-at-a-time rules.

    Year read loosely from the third ``/`` field; names trimmed; a NULL
    status counts as closed; the rate is rounded before ranking.
    """
    base = crimes.select(loose_year("date_rptd").alias("year"),
                         strip_text("area_name").alias("area_name"),
                         is_closed("status", null_is_closed=True).alias("closed"))
    rates = rate_by(base, ["year", "area_name"], "closed", rate="closed_rate")
    rates = rates.withColumn("closed_rate", round_half_up("closed_rate", digits))
    return (top_k_per_group(rates, ["year"], _rank_order(), k)
            .select("year", "area_name", "closed_rate", "rank")
            .orderBy(F.col("year").asc_nulls_first(), F.col("rank")))


def closure_rate_change_by_area(crimes: DataFrame) -> DataFrame:
    """Per area name and report year: cases, closed share, last year's closed
    share and the change, to show where clearance improves or slips.

    Rows without a parsed report year or an area name are left out.  The
    comparison is a window over the (area name, year) aggregate, a few dozen
    rows per area, never over raw rows.
    """
    rates = (closure_rates_by_area_year(crimes)
             .where(F.col("year").isNotNull() & F.col("area_name").isNotNull()))
    with_prev = previous_step_value(rates, ["area_name"], "year", "closed_rate",
                                    "prev_closed_rate")
    return with_prev.select("area_name", "year", "total_cases", "closed_rate",
                            "prev_closed_rate",
                            (F.col("closed_rate") - F.col("prev_closed_rate")).alias("change"))


def closure_rate_by_crime_type(crimes: DataFrame) -> DataFrame:
    """Closed share of cases per (crime code, description as written)."""
    base = crimes.select(F.col("crm_cd").alias("crime_code"),
                         F.col("crm_cd_desc").alias("description"),
                         is_closed("status").alias("closed"))
    return rate_by(base, ["crime_code", "description"], "closed", total="total_cases",
                   matched="closed_cases", rate="closed_rate")


# The same top-three-per-year analysis as one Spark SQL statement over the two
# report files exposed as views named after their tables.
TOP_CLOSURE_AREAS_SQL = (resources.files(__package__) / "sql" / "top_closure_areas.spark.sql").read_text()


def top_closure_areas_sql(spark: SparkSession, older: DataFrame, newer: DataFrame) -> DataFrame:
    """``top_closure_areas`` answered by a single SQL statement."""
    return query_views(spark, TOP_CLOSURE_AREAS_SQL,
                       **{CRIMES_OLD: older, CRIMES_NEW: newer})


def run_closure_rates_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return closure_rates_by_area_year(crime_reports(spark, root))


def run_top_closure_areas(spark: SparkSession, root: str) -> DataFrame:
    return top_closure_areas(crime_reports(spark, root))


def run_top_closure_areas_sql(spark: SparkSession, root: str) -> DataFrame:
    return top_closure_areas_sql(spark, read_source(spark, root, CRIMES_OLD),
                                 read_source(spark, root, CRIMES_NEW))


def run_top_closure_areas_lenient(spark: SparkSession, root: str) -> DataFrame:
    return top_closure_areas_lenient(crime_reports(spark, root))


def run_closure_rank_all_areas(spark: SparkSession, root: str) -> DataFrame:
    return closure_rank_all_areas(crime_reports(spark, root))


def run_closure_rate_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_by_crime_type(crime_reports(spark, root))


def run_closure_rate_change_by_area(spark: SparkSession, root: str) -> DataFrame:
    return closure_rate_change_by_area(crime_reports(spark, root))
