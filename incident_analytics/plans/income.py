"""Estimated income per person by ZIP code.

Census figures and incomes are both ZIP-level tables.  They are joined with
a plain equi-join: adaptive execution measures both sides at run time and
broadcasts the smaller one when it is small, or keeps a sort-merge join
otherwise.  Repeated ZIP codes multiply, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions import parse_currency, round_half_up, safe_ratio
from incident_analytics.operators import count_by, join_on_key, row_counts
from incident_analytics.sources.tables import (
    census_table, crime_reports, income_table, report_zip_codes,
)


def parsed_incomes(income: DataFrame) -> DataFrame:
    """Every income row with its currency text read as a number (NULL if not)."""
    return income.select("zip_code", "community",
                         F.col("estimated_median_income").alias("income_raw"),
                         parse_currency("estimated_median_income").alias("median_income"))


def income_per_person(census: DataFrame, income: DataFrame) -> DataFrame:
    """Median household income / average household size per matched ZIP code.

    NULL when the income is not a number or the household size is 0.
    """
    sizes = census.select("zip_code", F.col("average_household_size").alias("avg_household_size"))
    incomes = income.select("zip_code",
                            parse_currency("estimated_median_income").alias("median_income"))
    joined = join_on_key(sizes, incomes, "zip_code")
    return joined.select("zip_code", "avg_household_size", "median_income",
                         safe_ratio("median_income", "avg_household_size")
                         .alias("income_per_person"))


def income_per_person_rounded(census: DataFrame, income: DataFrame, digits: int = 2) -> DataFrame:
    """ZIP code and income per person rounded half up to cents."""
    return income_per_person(census, income).select(
        "zip_code", round_half_up("income_per_person", digits).alias("income_per_person"))


def income_join_row_counts(census: DataFrame, income: DataFrame) -> DataFrame:
    """All rows and distinct rows of the income-per-person result."""
    return row_counts(income_per_person(census, income))


def lookup_zip_income(census: DataFrame, income: DataFrame, zip_code: int = 90011) -> DataFrame:
    """The income-per-person rows of one ZIP code.

    The filter sits on the join key, so Catalyst applies it to both scans
    before the join.
    """
    return income_per_person(census, income).where(F.col("zip_code") == F.lit(int(zip_code)))


def unmatched_zip_codes(census: DataFrame, income: DataFrame) -> DataFrame:
    """ZIP codes present in only one of the two tables, and which one."""
    c = census.select("zip_code").where(F.col("zip_code").isNotNull()).distinct() \
        .withColumn("_census", F.lit(True))
    i = income.select("zip_code").where(F.col("zip_code").isNotNull()).distinct() \
        .withColumn("_income", F.lit(True))
    both = c.join(i, "zip_code", "full_outer")
    return (both.where(F.col("_census").isNull() | F.col("_income").isNull())
            .select("zip_code", F.when(F.col("_income").isNull(), F.lit("census_only"))
                    .otherwise(F.lit("income_only")).alias("side"))
            .orderBy("zip_code"))


def incident_rates_by_zip(crimes: DataFrame, report_zips: DataFrame, census: DataFrame,
                          income: DataFrame) -> DataFrame:
    """Per ZIP code of the census: reports, residents, reports per 1,000
    residents and income per person (mean income of the ZIP code's communities
    by household size).

    ``report_zips`` lists ``dr_no, zip_code``; a report counts once in each of
    its ZIP codes, however many rows it has.
    """
    placed = (report_zips.where(F.col("zip_code").isNotNull()).select("dr_no", "zip_code").distinct()
              .join(crimes.select("dr_no"), "dr_no", "left_semi"))
    incidents = count_by(placed, "zip_code", name="incidents")
    incomes = income.groupBy("zip_code").agg(F.avg(parse_currency("estimated_median_income")).alias("income"))
    return census.join(incidents, "zip_code", "left").join(incomes, "zip_code", "left").select(
        "zip_code", F.coalesce("incidents", F.lit(0)).alias("incidents"),
        F.col("total_population").alias("residents"),
        safe_ratio(1000 * F.coalesce("incidents", F.lit(0)), "total_population").alias("incidents_per_1000"),
        safe_ratio("income", "average_household_size").alias("income_per_person"))


def run_parsed_incomes(spark: SparkSession, root: str) -> DataFrame:
    return parsed_incomes(income_table(spark, root))


def run_income_per_person(spark: SparkSession, root: str) -> DataFrame:
    return income_per_person(census_table(spark, root), income_table(spark, root))


def run_income_per_person_rounded(spark: SparkSession, root: str) -> DataFrame:
    return income_per_person_rounded(census_table(spark, root), income_table(spark, root))


def run_income_join_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return income_join_row_counts(census_table(spark, root), income_table(spark, root))


def run_lookup_zip_income(spark: SparkSession, root: str, zip_code: int = 90011) -> DataFrame:
    return lookup_zip_income(census_table(spark, root), income_table(spark, root), zip_code)


def run_unmatched_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_zip_codes(census_table(spark, root), income_table(spark, root))


def run_incident_rates_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return incident_rates_by_zip(crime_reports(spark, root), report_zip_codes(spark, root),
                                 census_table(spark, root), income_table(spark, root))
