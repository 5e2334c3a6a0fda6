"""The source tables of a data root, read with declared schemas.

A data root is a folder holding one Parquet dataset per source, named
``<table>.parquet``: the two crime report files, police stations, the MO
code list (one text line per row), census figures and 2015 income.  Two more
are optional: the ZIP codes of reports, and public sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.operators.sets import union_all
from incident_analytics.schemas import (
    CENSUS, CENSUS_RENAMES, CENSUS_SCHEMA, CRIME_COLUMNS, CRIME_RENAMES, CRIMES_NEW, CRIMES_OLD,
    INCOME, INCOME_RENAMES, INCOME_SCHEMA, MO_CODES, REPORT_ZIPS, SITES, SOURCE_SCHEMAS,
    STATION_RENAMES, STATION_SCHEMA, STATIONS,
)
from incident_analytics.sources.files import read_parquet


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(source_path(root, table))


def crime_reports(spark: SparkSession, root: str, with_source: bool = False,
                  files: tuple[str, ...] = (CRIMES_OLD, CRIMES_NEW)) -> DataFrame:
    """Both crime report files stacked, every row kept (UNION ALL).

    The union adds no shuffle: each file stays a separate scan, and Catalyst
    pushes filters and column pruning into both.  ``with_source`` adds
    ``source_file`` naming the table each row came from.
    """
    parts = []
    for name in files:
        df = read_source(spark, root, name)
        if with_source:
            df = df.withColumn("source_file", F.lit(name))
        parts.append(df)
    return union_all(*parts, by_name=True)


def stations_table(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, STATIONS)


def code_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, MO_CODES)


def census_table(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, CENSUS)


def income_table(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, INCOME)


def report_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ZIP codes that each report number belongs to."""
    return read_source(spark, root, REPORT_ZIPS)


def public_sites(spark: SparkSession, root: str) -> DataFrame:
    """Public buildings and their coordinates."""
    return read_source(spark, root, SITES)


def _raw_names(df: DataFrame, renames: dict[str, str], columns: list[str]) -> DataFrame:
    return df.select(*[F.col(renames.get(c, c)).alias(c) for c in columns])


def ingested_tables(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """An ingest output root seen in the shape of the sources, so every
    analysis can run on ingested tables.

    Keys: ``crimes`` (both report files stacked, with ``source_file``) and
    the four other source table names.  Canonical names are mapped back to
    the source names, and MO code lines are rebuilt exactly from their
    (code, description) split.
    """
    root = out_root.rstrip("/")
    incidents = read_parquet(spark, f"{root}/incidents")
    crimes = _raw_names(incidents, CRIME_RENAMES, CRIME_COLUMNS + ["source_file"])
    codes = read_parquet(spark, f"{root}/mo_codes")
    lines = codes.select(
        F.when(F.col("description").isNull(), F.col("code"))
        .otherwise(F.concat(F.col("code"), F.lit(" "), F.col("description"))).alias("value"))
    return {
        "crimes": crimes,
        STATIONS: _raw_names(read_parquet(spark, f"{root}/police_stations"), STATION_RENAMES,
                             STATION_SCHEMA.fieldNames()),
        MO_CODES: lines,
        CENSUS: _raw_names(read_parquet(spark, f"{root}/census"), CENSUS_RENAMES,
                           CENSUS_SCHEMA.fieldNames()),
        INCOME: _raw_names(read_parquet(spark, f"{root}/income"), INCOME_RENAMES,
                           INCOME_SCHEMA.fieldNames()),
    }
