"""How often each MO code appears in incident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions import split_code_line, tokenize
from incident_analytics.operators import join_dimension
from incident_analytics.sources.tables import code_lines, crime_reports


def _token_occurrences(crimes: DataFrame) -> DataFrame:
    """One row per token occurrence, with ``first`` = 1 on the token's first
    occurrence in its row (so summing ``first`` counts rows, not repeats)."""
    tokens = crimes.select(tokenize("mocodes").alias("_tokens"))
    return (tokens.select("_tokens", F.posexplode("_tokens").alias("_pos", "code"))
            .select("code", (F.array_position("_tokens", F.col("code")) == F.col("_pos") + 1)
                    .cast("int").alias("first")))


def mo_code_frequencies(crimes: DataFrame, lines: DataFrame) -> DataFrame:
    """Per distinct token: rows containing it, total occurrences, and whether
    the code list knows it, most frequent first.

    Token counts aggregate map-side (a few dominant codes shrink to one
    partial row per task); the code list is a size-checked dimension joined
    to the aggregated tokens, not to the incidents.
    """
    freq = (_token_occurrences(crimes.where(F.col("mocodes").isNotNull()))
            .groupBy("code")
            .agg(F.sum("first").cast("long").alias("reports"),
                 F.count(F.lit(1)).alias("occurrences")))
    code, _ = split_code_line("value")
    known = (lines.select(code.alias("_known")).where(F.col("_known").isNotNull())
             .distinct())
    joined = join_dimension(freq, known, F.col("code") == F.col("_known"), how="left")
    return (joined.select("code", "reports", "occurrences",
                          F.col("_known").isNotNull().alias("in_code_list"))
            .orderBy(F.col("reports").desc(), F.col("code").asc()))


def approx_top_mo_codes(crimes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tokens found in the most incident rows, with their counts.

    Counts are exact, which meets any error allowance: each task sends one
    partial count per distinct token it saw (combined map-side, so a dominant
    code costs one row per task), the shuffle grows with the number of
    distinct tokens rather than rows, and the top-k is a per-partition
    ``TakeOrderedAndProject``, never a global sort.
    """
    tokens = F.explode(F.array_distinct(tokenize("mocodes"))).alias("code")
    counts = (crimes.where(F.col("mocodes").isNotNull()).select(tokens)
              .groupBy("code").agg(F.count(F.lit(1)).alias("reports_estimate")))
    return counts.orderBy(F.col("reports_estimate").desc(), F.col("code").asc()).limit(k)


def run_mo_code_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return mo_code_frequencies(crime_reports(spark, root), code_lines(spark, root))


def run_approx_top_mo_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approx_top_mo_codes(crime_reports(spark, root), k)
