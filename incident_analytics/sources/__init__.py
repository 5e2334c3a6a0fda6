"""Reading and writing the datasets."""

from incident_analytics.sources.files import (
    query_views, read_csv, read_lines, read_parquet, write_table,
)
from incident_analytics.sources.tables import (
    census_table, code_lines, crime_reports, income_table, ingested_tables, read_source,
    stations_table,
)

__all__ = [
    "census_table", "code_lines", "crime_reports", "income_table", "ingested_tables",
    "query_views",
    "read_csv", "read_lines", "read_parquet", "read_source", "stations_table",
    "write_table",
]
