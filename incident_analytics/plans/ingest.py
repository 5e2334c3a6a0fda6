"""Ingest: convert the five source datasets into Parquet tables.

Each dataset is read with its declared schema, renamed to canonical column
names and written to its own folder under an output root, replacing earlier
output; the written table is then read back.  Values are copied unchanged:
cleaning and parsing belong to the analyses, so the ingested tables stay a
faithful record of what arrived.

Sources can be the original CSV exports and the MO code text file
(``ingest_files``) or already columnar tables with the raw column names
(``ingest_all`` with ``source_tables``).  The five writes are submitted
together, so the small tables are written while the incidents are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.config import output_location
from incident_analytics.functions import split_code_line
from incident_analytics.operators import union_all
from incident_analytics.schemas import (
    CENSUS, CENSUS_RENAMES, CENSUS_SCHEMA, CRIME_COLUMNS, CRIME_RENAMES, CRIME_SCHEMA,
    CRIMES_NEW, CRIMES_OLD, INCOME, INCOME_RENAMES, INCOME_SCHEMA, MO_CODES,
    STATION_RENAMES, STATION_SCHEMA, STATIONS,
)
from incident_analytics.sources.files import (
    read_csv, read_lines, read_parquet, write_table, write_tables,
)
from incident_analytics.sources.tables import read_source

# Output folder of each dataset under the output root.
OUTPUT_NAMES = {
    "incidents": "incidents",
    "police_stations": "police_stations",
    "mo_codes": "mo_codes",
    "census": "census",
    "income": "income",
}


def incidents_frame(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Crime report files stacked by position, canonical names, ``source_file``.

    ``reports`` maps a file name to its rows; every row is kept.
    """
    parts = []
    for name, df in reports.items():
        cols = [F.col(df.columns[i]).alias(CRIME_RENAMES.get(c, c))
                for i, c in enumerate(CRIME_COLUMNS)]
        parts.append(df.select(*cols, F.lit(name).alias("source_file")))
    return union_all(*parts)


def stations_frame(stations: DataFrame) -> DataFrame:
    return stations.select(*[F.col(c).alias(STATION_RENAMES.get(c, c))
                             for c in STATION_SCHEMA.fieldNames()])


def mo_codes_frame(lines: DataFrame) -> DataFrame:
    """One (code, description) row per line; blank and repeated lines kept."""
    code, description = split_code_line(lines.columns[0])
    return lines.select(code.alias("code"), description.alias("description"))


def census_frame(census: DataFrame) -> DataFrame:
    return census.select(*[F.col(c).alias(CENSUS_RENAMES.get(c, c))
                           for c in CENSUS_SCHEMA.fieldNames()])


def income_frame(income: DataFrame) -> DataFrame:
    return income.select(*[F.col(c).alias(INCOME_RENAMES.get(c, c))
                           for c in INCOME_SCHEMA.fieldNames()])


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and scan the result."""
    write_table(df, path)
    return read_parquet(df.sparkSession, path)


def ingest_crime_reports(reports: Mapping[str, DataFrame], out_path: str) -> DataFrame:
    """Stack the crime report files by position into the incidents table
    (canonical names, ``source_file``, every row kept), write and read back."""
    return write_and_read_back(incidents_frame(reports), out_path)


def ingest_police_stations(stations: DataFrame, out_path: str) -> DataFrame:
    """Write the station list with canonical names (``precinct``,
    ``station_lon``, ``station_lat``) and read it back."""
    return write_and_read_back(stations_frame(stations), out_path)


def ingest_mo_codes(lines: DataFrame, out_path: str) -> DataFrame:
    """Split each MO code line at its first space into (code, description),
    write the code table and read it back."""
    return write_and_read_back(mo_codes_frame(lines), out_path)


def ingest_census_zip(census: DataFrame, out_path: str) -> DataFrame:
    """Write census figures by ZIP code with canonical names and read them back."""
    return write_and_read_back(census_frame(census), out_path)


def ingest_income_2015(income: DataFrame, out_path: str) -> DataFrame:
    """Write income by ZIP code and community, currency text kept raw, and
    read it back."""
    return write_and_read_back(income_frame(income), out_path)


def ingest_all(spark: SparkSession, sources: Mapping[str, DataFrame], out_root: str,
               mode: str = "overwrite") -> DataFrame:
    """Write all five tables under ``out_root`` and report rows per dataset.

    ``sources`` maps the six source table names to their rows.  The report
    counts the written tables, read back from storage.  ``mode="version"`` keeps
    the earlier tables in use until the new ones are complete.
    """
    root = out_root.rstrip("/")
    frames = {
        "incidents": incidents_frame({CRIMES_OLD: sources[CRIMES_OLD],
                                      CRIMES_NEW: sources[CRIMES_NEW]}),
        "police_stations": stations_frame(sources[STATIONS]),
        "mo_codes": mo_codes_frame(sources[MO_CODES]),
        "census": census_frame(sources[CENSUS]),
        "income": income_frame(sources[INCOME]),
    }
    paths = {name: f"{root}/{OUTPUT_NAMES[name]}" for name in frames}
    write_tables({paths[name]: df for name, df in frames.items()}, mode)
    return rows_written({name: read_parquet(spark, paths[name]) for name in frames}, "dataset")


def rows_written(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """One row per written table: its name and its row count."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(name).alias(label), "rows_written")
              for name, df in tables.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def source_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six source tables of a columnar data root."""
    return {name: read_source(spark, root, name)
            for name in (CRIMES_OLD, CRIMES_NEW, STATIONS, MO_CODES, CENSUS, INCOME)}


def source_files(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The six sources from their original files: CSV exports with a header
    row, and the MO code list as plain text lines.

    Quoted values may hold line breaks.  A source can be a folder of files.
    """
    schemas = {CRIMES_OLD: CRIME_SCHEMA, CRIMES_NEW: CRIME_SCHEMA, STATIONS: STATION_SCHEMA,
               CENSUS: CENSUS_SCHEMA, INCOME: INCOME_SCHEMA}
    out = {name: read_csv(spark, paths[name], schema, multiLine="true")
           for name, schema in schemas.items()}
    out[MO_CODES] = read_lines(spark, paths[MO_CODES])
    return out


def ingest_files(spark: SparkSession, paths: Mapping[str, str], out_root: str) -> DataFrame:
    """Ingest from the original CSV and text files."""
    return ingest_all(spark, source_files(spark, paths), out_root)


def _out(spark: SparkSession, root: str, out_root: str | None) -> str:
    return (out_root or output_location(spark, "ingest", root)).rstrip("/")


def run_ingest_crime_reports(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    reports = {n: read_source(spark, root, n) for n in (CRIMES_OLD, CRIMES_NEW)}
    return ingest_crime_reports(reports, f"{_out(spark, root, out_root)}/incidents")


def run_ingest_police_stations(spark: SparkSession, root: str,
                               out_root: str | None = None) -> DataFrame:
    return ingest_police_stations(read_source(spark, root, STATIONS),
                                  f"{_out(spark, root, out_root)}/police_stations")


def run_ingest_mo_codes(spark: SparkSession, root: str,
                        out_root: str | None = None) -> DataFrame:
    return ingest_mo_codes(read_source(spark, root, MO_CODES), f"{_out(spark, root, out_root)}/mo_codes")


def run_ingest_census_zip(spark: SparkSession, root: str,
                          out_root: str | None = None) -> DataFrame:
    return ingest_census_zip(read_source(spark, root, CENSUS), f"{_out(spark, root, out_root)}/census")


def run_ingest_income_2015(spark: SparkSession, root: str,
                           out_root: str | None = None) -> DataFrame:
    return ingest_income_2015(read_source(spark, root, INCOME), f"{_out(spark, root, out_root)}/income")


def run_ingest_all_datasets(spark: SparkSession, root: str,
                            out_root: str | None = None) -> DataFrame:
    return ingest_all(spark, source_tables(spark, root), _out(spark, root, out_root))
