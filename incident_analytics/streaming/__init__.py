"""Structured Streaming jobs over arriving crime report files.

Each job reads a folder of report files as a stream with the declared
schema, keeps its progress (and, for aggregates, its running state) in a
checkpoint folder on shared storage, and writes to a result table.  After a
stop, starting the same job with the same checkpoint resumes exactly where
it left off: files already committed are not read again, files not yet
committed are.
"""

from incident_analytics.streaming.jobs import (
    crime_report_stream, incremental_crime_report_ingest, streaming_assault_age_groups,
    streaming_closure_rates, streaming_daily_report_counts,
    streaming_weapon_counts_by_area,
)

__all__ = [
    "crime_report_stream", "incremental_crime_report_ingest",
    "streaming_assault_age_groups", "streaming_closure_rates",
    "streaming_daily_report_counts", "streaming_weapon_counts_by_area",
]
