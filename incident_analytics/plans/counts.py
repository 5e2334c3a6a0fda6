"""Counts over the stacked crime reports: by year, month, area, status,
crime type and description, plus report delays.

Every count is a grouped aggregation that Spark combines map-side before the
shuffle, so skewed keys (one area holding a large share of reports) shrink
to one partial row per task before they travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions import parse_report_date, report_year, valid_point
from incident_analytics.operators import (
    approx_quantiles_by, count_by, previous_step_value,
)
from incident_analytics.sources.tables import crime_reports


def report_years(crimes: DataFrame) -> DataFrame:
    """Distinct report years, NULL (unparseable dates) first."""
    return (crimes.select(report_year("date_rptd").alias("year")).distinct()
            .orderBy(F.col("year").asc_nulls_first()))


def incidents_by_area_year(crimes: DataFrame) -> DataFrame:
    """Rows per (report year, area number)."""
    return (count_by(crimes, report_year("date_rptd").alias("year"),
                     F.col("area").alias("area_id"), name="incidents")
            .orderBy(F.col("year").asc_nulls_first(), F.col("area_id").asc_nulls_first()))


def yearly_incident_change_by_area(crimes: DataFrame) -> DataFrame:
    """Per area and report year: count, last year's count and the change.

    The window runs over the aggregated (area, year) table, a few dozen rows
    per area, never over raw rows.
    """
    counts = count_by(
        crimes.select(F.col("area").alias("area_id"), report_year("date_rptd").alias("year"))
        .where(F.col("area_id").isNotNull() & F.col("year").isNotNull()),
        "area_id", "year", name="incidents")
    with_prev = previous_step_value(counts, ["area_id"], "year", "incidents", "prev_incidents")
    return with_prev.withColumn("change", F.col("incidents") - F.col("prev_incidents"))


def monthly_incident_counts(crimes: DataFrame) -> DataFrame:
    """Rows per (area, first day of the occurrence month); empty months absent."""
    month = F.trunc(parse_report_date("date_occ"), "month")
    base = (crimes.select(F.col("area").alias("area_id"), month.alias("month"))
            .where(F.col("area_id").isNotNull() & F.col("month").isNotNull()))
    return count_by(base, "area_id", "month", name="incidents")


def report_delays(crimes: DataFrame) -> DataFrame:
    """(area_id, delay): days from occurrence to report, both dates parsed
    strictly; rows without both dates or without an area are left out."""
    delay = F.datediff(parse_report_date("date_rptd"), parse_report_date("date_occ"))
    return (crimes.select(F.col("area").alias("area_id"), delay.alias("delay"))
            .where(F.col("area_id").isNotNull() & F.col("delay").isNotNull()))


def report_delay_by_area(crimes: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Days from occurrence to report per area: mean, maximum, late reports."""
    return report_delays(crimes).groupBy("area_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("delay") > late_after_days, 1)).alias("late_reports"))


def report_delay_by_crime_type(crimes: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Days from occurrence to report per (crime code, description as
    written): reports with both dates parsed, mean and largest delay, and
    reports filed more than ``late_after_days`` days after the incident.

    Crime types that are typically reported late (fraud, abuse) stand out
    here; NULL codes and descriptions form groups.
    """
    delay = F.datediff(parse_report_date("date_rptd"), parse_report_date("date_occ"))
    base = (crimes.select(F.col("crm_cd").alias("crime_code"),
                          F.col("crm_cd_desc").alias("description"), delay.alias("delay"))
            .where(F.col("delay").isNotNull()))
    return base.groupBy("crime_code", "description").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("delay") > late_after_days, 1)).alias("late_reports"))


def report_delay_quantiles(crimes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of report delay per area."""
    return approx_quantiles_by(
        report_delays(crimes), ["area_id"], "delay", [0.25, 0.5, 0.75, 0.99],
        ["p25_days", "p50_days", "p75_days", "p99_days"], accuracy, count_name="reports")


def status_counts(crimes: DataFrame) -> DataFrame:
    """Rows per status value exactly as written; NULL is one row."""
    return count_by(crimes, "status", name="n")


def area_incident_counts(crimes: DataFrame) -> DataFrame:
    """Rows per (area number, area name as written), most first."""
    return (count_by(crimes, F.col("area").alias("area_id"), "area_name", name="incidents")
            .orderBy(F.col("incidents").desc(), F.col("area_id").asc_nulls_first(),
                     F.col("area_name").asc_nulls_first()))


def area_name_variants(crimes: DataFrame) -> DataFrame:
    """Areas written in two or more ways, with each spelling's row count.

    Spellings compare exactly; a NULL name is a spelling of its own.
    """
    pairs = count_by(crimes.where(F.col("area").isNotNull()),
                     F.col("area").alias("area_id"), "area_name", name="n")
    spellings = F.count(F.lit(1)).over(Window.partitionBy("area_id"))
    return (pairs.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2)
            .select("area_id", "area_name", "n"))


def crime_type_counts(crimes: DataFrame) -> DataFrame:
    """Rows per (crime code, description as written), most first."""
    return (count_by(crimes, F.col("crm_cd").alias("crime_code"),
                     F.col("crm_cd_desc").alias("description"), name="n")
            .orderBy(F.col("n").desc(), F.col("crime_code").asc_nulls_first(),
                     F.col("description").asc_nulls_first()))


def descriptions_containing(crimes: DataFrame, phrase: str = "AGGRAVATED ASSAULT") -> DataFrame:
    """Rows per description containing ``phrase`` (case-sensitive literal)."""
    kept = crimes.where(F.col("crm_cd_desc").contains(phrase))
    return count_by(kept, F.col("crm_cd_desc").alias("description"), name="n")


def approx_distinct_reports_by_area(crimes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct report numbers per area name (HyperLogLog++, about
    1% relative error, exact for small counts) and the exact row count.

    The sketch has a fixed size per group and merges across partitions, so a
    hot area costs no more memory than a small one.
    """
    return crimes.groupBy("area_name").agg(
        F.approx_count_distinct("dr_no", rsd).alias("distinct_reports"),
        F.count(F.lit(1)).alias("rows"))


def valid_coordinate_counts(crimes: DataFrame) -> DataFrame:
    """Per area number: all rows and rows with usable coordinates."""
    return crimes.groupBy(F.col("area").alias("area_id")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(valid_point("lat", "lon"), 1)).alias("valid_rows"))


def run_report_years(spark: SparkSession, root: str) -> DataFrame:
    return report_years(crime_reports(spark, root))


def run_incidents_by_area_year(spark: SparkSession, root: str) -> DataFrame:
    return incidents_by_area_year(crime_reports(spark, root))


def run_yearly_incident_change_by_area(spark: SparkSession, root: str) -> DataFrame:
    return yearly_incident_change_by_area(crime_reports(spark, root))


def run_monthly_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return monthly_incident_counts(crime_reports(spark, root))


def run_report_delay_by_area(spark: SparkSession, root: str) -> DataFrame:
    return report_delay_by_area(crime_reports(spark, root))


def run_report_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return report_delay_quantiles(crime_reports(spark, root))


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return status_counts(crime_reports(spark, root))


def run_area_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return area_incident_counts(crime_reports(spark, root))


def run_area_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return area_name_variants(crime_reports(spark, root))


def run_crime_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return crime_type_counts(crime_reports(spark, root))


def run_descriptions_containing(spark: SparkSession, root: str,
                                phrase: str = "AGGRAVATED ASSAULT") -> DataFrame:
    return descriptions_containing(crime_reports(spark, root), phrase)


def run_approx_distinct_reports_by_area(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_reports_by_area(crime_reports(spark, root))


def run_valid_coordinate_counts(spark: SparkSession, root: str) -> DataFrame:
    return valid_coordinate_counts(crime_reports(spark, root))


def run_report_delay_by_crime_type(spark: SparkSession, root: str) -> DataFrame:
    return report_delay_by_crime_type(crime_reports(spark, root))
