"""Tables published in versions.  All reports are made up for the test."""

import pytest
from pyspark.sql import functions as F

from incident_analytics.plans import ingest
from incident_analytics.schemas import CRIMES_NEW, CRIMES_OLD
from incident_analytics.sources.files import read_parquet, write_table
from incident_analytics.sources.tables import ingested_tables
from incident_analytics.sources.versions import (
    current_version, publish_version, read_version, table_versions, use_version,
)


def test_a_stopped_write_leaves_the_version_before(spark, tmp_path):
    path = str(tmp_path / "table")
    assert current_version(spark, path) is None and table_versions(spark, path) == []
    write_table(spark.range(5), path, mode="version")
    broken = spark.range(1000).select(F.when(F.col("id") == 900, F.raise_error("stopped")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_version(broken, path)
    assert read_parquet(spark, path).count() == 5 and table_versions(spark, path) == [1]
    # A new version may be made from the one before.
    assert publish_version(read_version(spark, path).where("id > 1"), path) == 2
    assert read_parquet(spark, path).count() == 3 and read_version(spark, path, 1).count() == 5
    use_version(spark, path, 1)
    assert read_parquet(spark, path).count() == 5 and publish_version(spark.range(1), path) == 3
    with pytest.raises(ValueError, match="no version 9"):
        use_version(spark, path, 9)


def test_ingested_tables_can_be_versioned(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    sources = ingest.source_tables(spark, root)
    for _ in range(2):
        ingest.ingest_all(spark, sources, str(tmp_path), mode="version")
    assert table_versions(spark, str(tmp_path / "incidents")) == [1, 2]
    assert ingested_tables(spark, str(tmp_path))["crimes"].count() == sources[CRIMES_OLD].count() + sources[CRIMES_NEW].count()
