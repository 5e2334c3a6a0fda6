"""Aggravated assaults by victim age group.

The description filter is a literal, case-sensitive substring test, which
Spark pushes into the Parquet scan of both report files, and the age group
is a native CASE expression, so the whole job is one scan, one partial
aggregation and a shuffle of at most four rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions import age_group
from incident_analytics.operators import count_by, filter_contains, filter_range
from incident_analytics.sources.tables import crime_reports

ASSAULT_PHRASE = "AGGRAVATED ASSAULT"


def assault_rows(crimes: DataFrame, phrase: str = ASSAULT_PHRASE,
                 min_age: int | None = 0) -> DataFrame:
    """Reports whose description contains ``phrase`` and whose age is known
    (and at least ``min_age`` unless it is None), with their age group."""
    kept = filter_range(filter_contains(crimes, "crm_cd_desc", phrase), "vict_age", lo=min_age)
    return kept.withColumn("age_group", age_group("vict_age"))


def assault_age_groups(crimes: DataFrame, phrase: str = ASSAULT_PHRASE,
                       min_age: int | None = 0) -> DataFrame:
    """Matching reports per age group, largest group first.

    ``min_age=None`` counts negative ages as children, as a row-at-a-time
    classifier without a lower bound would.
    """
    return (count_by(assault_rows(crimes, phrase, min_age), "age_group", name="incidents")
            .orderBy(F.col("incidents").desc(), F.col("age_group").asc()))


def assault_age_groups_by_area(crimes: DataFrame, phrase: str = ASSAULT_PHRASE,
                               min_age: int | None = 0) -> DataFrame:
    """Matching reports per (area name as written, age group)."""
    return count_by(assault_rows(crimes, phrase, min_age), "area_name", "age_group",
                    name="incidents")


def run_assault_age_groups(spark: SparkSession, root: str) -> DataFrame:
    return assault_age_groups(crime_reports(spark, root))


def run_assault_age_groups_all_ages(spark: SparkSession, root: str) -> DataFrame:
    return assault_age_groups(crime_reports(spark, root), min_age=None)


def run_assault_age_groups_by_area(spark: SparkSession, root: str) -> DataFrame:
    return assault_age_groups_by_area(crime_reports(spark, root))
