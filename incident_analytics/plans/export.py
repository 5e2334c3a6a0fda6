"""Run the four headline analyses and write each result as a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.config import output_location
from incident_analytics.operators import union_all
from incident_analytics.plans.assaults import assault_age_groups
from incident_analytics.plans.closure import top_closure_areas
from incident_analytics.plans.income import income_per_person
from incident_analytics.plans.ingest import ingest_all, ingest_files, rows_written, source_tables
from incident_analytics.sources.files import read_parquet, write_tables
from incident_analytics.plans.weapons import weapon_station_distance
from incident_analytics.schemas import CENSUS, INCOME, MO_CODES, STATIONS
from incident_analytics.sources.tables import (
    census_table, code_lines, crime_reports, income_table, ingested_tables, stations_table,
)


def analysis_results(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four analyses with their default parameters, as lazy plans.

    ``tables`` holds ``crimes`` (both report files stacked) and the other
    source tables by name, for example ``ingested_tables(spark, out_root)``.
    """
    crimes = tables["crimes"]
    return {
        "assault_age_groups": assault_age_groups(crimes),
        "top_closure_areas": top_closure_areas(crimes),
        "income_per_person": income_per_person(tables[CENSUS], tables[INCOME]),
        "weapon_station_distance": weapon_station_distance(crimes, tables[STATIONS],
                                                           tables[MO_CODES]),
    }


def source_analysis_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables ``analysis_results`` needs, read from a source data root."""
    return {"crimes": crime_reports(spark, root), STATIONS: stations_table(spark, root),
            MO_CODES: code_lines(spark, root), CENSUS: census_table(spark, root),
            INCOME: income_table(spark, root)}


def export_analysis_results(spark: SparkSession, tables: Mapping[str, DataFrame],
                            out_root: str) -> DataFrame:
    """Write each analysis under ``out_root/<name>`` (replacing earlier
    output) and report the rows of each written table."""
    base = out_root.rstrip("/")
    results = analysis_results(tables)
    write_tables({f"{base}/{name}": df for name, df in results.items()})
    return rows_written({name: read_parquet(spark, f"{base}/{name}") for name in results},
                        "analysis")


#: The column of each analysis that names a row, and the one with its figure.
NAME_AND_VALUE = {
    "assault_age_groups": ("age_group", None),
    "top_closure_areas": ("area_name", "closed_rate"),
    "income_per_person": ("zip_code", "income_per_person"),
    "weapon_station_distance": ("area_name", "avg_distance_km"),
}


def combined_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all four analyses in one table: ``analysis, name, year,
    rank, incidents, value``; what an analysis lacks is null."""
    parts = []
    for analysis, df in results.items():
        name, value = NAME_AND_VALUE[analysis]
        own = lambda c, kind: (F.col(c) if c in df.columns else F.lit(None)).cast(kind)
        parts.append(df.select(
            F.lit(analysis).alias("analysis"), own(name, "string").alias("name"),
            own("year", "int").alias("year"), own("rank", "int").alias("rank"),
            own("incidents", "long").alias("incidents"), own(value, "double").alias("value")))
    return union_all(*parts)


def analyses_from_files(spark: SparkSession, paths: Mapping[str, str], out_root: str) -> DataFrame:
    """Ingest the original CSV and text files into tables under ``out_root``
    (replacing earlier ones) and run the four analyses on these tables.

    ``paths`` maps the six source names to files or folders of files.
    """
    ingest_files(spark, paths, out_root)
    return combined_results(analysis_results(ingested_tables(spark, out_root)))


def run_analysis_results_export(spark: SparkSession, root: str,
                                out_root: str | None = None) -> DataFrame:
    """Ingest the sources of ``root``, run the analyses on the ingested tables
    and write the results; both replace what an earlier run left."""
    out = (out_root or output_location(spark, "results", root)).rstrip("/")
    ingest_all(spark, source_tables(spark, root), f"{out}/tables")
    return export_analysis_results(spark, ingested_tables(spark, f"{out}/tables"), f"{out}/results")
