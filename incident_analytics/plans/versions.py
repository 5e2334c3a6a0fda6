"""The merged report table, published anew with each delivery of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.config import fresh_location
from incident_analytics.operators import union_all
from incident_analytics.plans.incidents import latest_report_versions
from incident_analytics.schemas import CRIMES_NEW, CRIMES_OLD
from incident_analytics.sources.tables import crime_reports
from incident_analytics.sources.versions import current_version, publish_version, read_version


def _digests(table: DataFrame, suffix: str) -> DataFrame:
    """``dr_no`` and two hashes of the whole row, told apart by ``suffix``."""
    columns = [F.col(c) for c in table.columns]
    # Hashes skip nulls, so which columns are null is hashed too.
    missing = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return table.select(F.col("dr_no").alias(f"dr_no{suffix}"), F.xxhash64(missing, *columns).alias(f"a{suffix}"),
                        F.xxhash64(*columns[::-1], missing).alias(f"b{suffix}"))


def publish_delivery(delivery: DataFrame, path: str) -> DataFrame:
    """Merge a delivery of reports (with ``source_file``) into the table at
    ``path`` and publish the result as its next version.

    Returns one row: the version's number, its reports, and how many of them
    were added, revised (in any column) or left unchanged by the delivery.
    The merge starts from the version in use, not from earlier deliveries.
    """
    spark = delivery.sparkSession
    known = current_version(spark, path)
    before = None if known is None else read_version(spark, path)
    delivered = delivery.withColumn("copies", F.lit(1).cast("long"))
    merged = latest_report_versions(delivered if before is None else before.unionByName(delivered))
    version = publish_version(merged, path)
    after = _digests(read_version(spark, path, version), "")
    if before is None:
        before = merged.limit(0)
    same = F.col("a").eqNullSafe(F.col("a_before")) & F.col("b").eqNullSafe(F.col("b_before"))
    compared = after.join(_digests(before, "_before"), F.col("dr_no").eqNullSafe(F.col("dr_no_before")), "left")
    return compared.agg(
        F.lit(version).alias("version"), F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("a_before").isNull()).alias("added"),
        F.count_if(F.col("a_before").isNotNull() & ~same).alias("revised"), F.count_if(same).alias("unchanged"))


def versioned_report_table(deliveries: dict[str, DataFrame], path: str) -> DataFrame:
    """Publish one version per delivery, in turn: ``version, source_file,
    reports, added, revised, unchanged``."""
    return union_all(*[publish_delivery(rows, path).select(
        "version", F.lit(name).alias("source_file"), "reports", "added", "revised", "unchanged")
        for name, rows in deliveries.items()])


def run_versioned_report_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Publish the older and then the newer report file as versions of one
    merged table (a new table unless ``out_path`` names one)."""
    return versioned_report_table(
        {name: crime_reports(spark, root, with_source=True, files=(name,)) for name in (CRIMES_OLD, CRIMES_NEW)},
        out_path or fresh_location(spark, "reports"))
