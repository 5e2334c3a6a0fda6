"""Streaming ingest and running aggregates.

Sinks and guarantees:

* ingest appends through Spark's file sink, whose commit log makes each
  micro-batch appear exactly once in the table, also after a restart;
* running aggregates keep their state in the checkpoint's state store and
  publish the complete, current result after every micro-batch in a folder
  of its own, so a reader always finds a whole result and replaying a batch
  after a failure rewrites the same content;
* daily counts are windowed by report date with a watermark: a day is
  published once the watermark passes its end, and rows arriving later
  than the allowed lateness are dropped.

Running aggregates keep a few state partitions (``STATE_PARTITIONS``)
rather than the session's shuffle partition count, since their keys are
few; the caller's session setting is left as it was.

Jobs run with ``trigger(availableNow=True)`` by default: process everything
that has arrived, then stop, and return the result table.  Pass ``trigger``
(for example ``{"processingTime": "1 minute"}``) to keep running; the call
then returns at once with the table as published so far, and the running
query is listed in ``spark.streams.active``.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from incident_analytics.config import fresh_location
from incident_analytics.functions import parse_report_timestamp, tokenize
from incident_analytics.operators import flag_any_token
from incident_analytics.plans.assaults import assault_rows
from incident_analytics.plans.closure import closure_rates_by_area_year
from incident_analytics.plans.ingest import incidents_frame
from incident_analytics.plans.weapons import weapon_codes
from incident_analytics.schemas import CRIME_SCHEMA, CRIMES_NEW
from incident_analytics.sources.tables import code_lines

DEFAULT_TRIGGER: dict[str, Any] = {"availableNow": True}


def crime_report_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Crime report Parquet files arriving in ``folder``, as a stream.

    ``max_files_per_trigger`` splits a backlog into smaller batches.  Don't set
    it for jobs with a watermark: rows of a later batch could count as late.
    """
    reader = spark.readStream.schema(CRIME_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A published table, or no rows while nothing has been published."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _publish(result: DataFrame, batch_id: int, table_path: str) -> None:
    """Write a batch's result into a folder of its own.  As one file, it is
    there either whole or not at all, and a repeated batch replaces it."""
    result.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def _newest_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the latest batch published."""
    batches = _read_result(spark, path, f"{schema}, batch bigint")
    newest = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == F.lit(newest)).drop("batch")


# State partitions of the running aggregates.  Their keys are few (age
# groups, years and area names, open days per area), so a handful of
# partitions holds all state, however much data streams through: volume is
# combined before the state shuffle.  A stateful query fixes this count when
# it first starts, from ``spark.sql.shuffle.partitions``, and keeps it in its
# checkpoint; left at a large cluster-wide value, every micro-batch would
# schedule that many mostly empty tasks.  ``None`` keeps the session's value.
STATE_PARTITIONS = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _run(spark: SparkSession, writer, trigger: dict[str, Any] | None,
         state_partitions: int | None = None) -> None:
    """Start the query; wait for it when the trigger processes what has
    arrived and stops.

    A query copies the session's settings when it starts, so the state
    partition count is set only around ``start`` and the caller's value is
    restored at once.
    """
    trig = trigger or DEFAULT_TRIGGER
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    if state_partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        query = writer.trigger(**trig).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)
    if trig.get("availableNow") or trig.get("once"):
        query.awaitTermination()


def _publish_complete(agg: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict[str, Any] | None, state_partitions: int | None) -> None:
    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, batch_id, table_path)

    writer = (agg.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    _run(agg.sparkSession, writer, trigger, state_partitions)


def incremental_crime_report_ingest(spark: SparkSession, folder: str, table_path: str,
                                    checkpoint: str, file_glob: str | None = None,
                                    source_name: str = CRIMES_NEW,
                                    trigger: dict[str, Any] | None = None) -> DataFrame:
    """Append arriving report files to the incidents table, exactly once.

    Rows are renamed to canonical names and tagged with ``source_file``;
    values are unchanged.  Returns the table as committed so far.
    """
    rows = incidents_frame({source_name: crime_report_stream(spark, folder, file_glob)})
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    _run(spark, writer, trigger)
    return spark.read.parquet(table_path)


def streaming_assault_age_groups(spark: SparkSession, folder: str, table_path: str,
                                 checkpoint: str, file_glob: str | None = None,
                                 trigger: dict[str, Any] | None = None,
                                 state_partitions: int | None = STATE_PARTITIONS) -> DataFrame:
    """Running aggravated-assault counts per victim age group."""
    stream = crime_report_stream(spark, folder, file_glob)
    agg = assault_rows(stream).groupBy("age_group").agg(F.count(F.lit(1)).alias("incidents"))
    _publish_complete(agg, table_path, checkpoint, trigger, state_partitions)
    schema = "age_group string, incidents bigint"
    return (_newest_result(spark, table_path, schema)
            .orderBy(F.col("incidents").desc(), F.col("age_group")))


def streaming_closure_rates(spark: SparkSession, folder: str, table_path: str,
                            checkpoint: str, file_glob: str | None = None,
                            trigger: dict[str, Any] | None = None,
                            state_partitions: int | None = STATE_PARTITIONS) -> DataFrame:
    """Running closed-case share per (report year, area name)."""
    stream = crime_report_stream(spark, folder, file_glob)
    _publish_complete(closure_rates_by_area_year(stream), table_path, checkpoint, trigger,
                      state_partitions)
    schema = ("year int, area_name string, total_cases bigint, closed_cases bigint, "
              "closed_rate double")
    return _newest_result(spark, table_path, schema)


def streaming_weapon_counts_by_area(spark: SparkSession, folder: str, lines: DataFrame,
                                    table_path: str, checkpoint: str,
                                    file_glob: str | None = None,
                                    trigger: dict[str, Any] | None = None) -> DataFrame:
    """Running count of weapon-related reports per area name.

    Each micro-batch is matched with the static code list like any table, so
    the list may be of any size.  Its counts are published under the number
    of the batch and added up on reading.
    """
    codes = weapon_codes(lines)

    def count(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_any_token(batch, tokenize("mocodes"), codes, "code", "_w")
        counts = flagged.where(F.col("_w") == 1).groupBy("area_name").agg(
            F.count(F.lit(1)).alias("weapon_incidents"))
        _publish(counts, batch_id, table_path)

    writer = (crime_report_stream(spark, folder, file_glob).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(count))
    _run(spark, writer, trigger)
    counted = _read_result(spark, table_path, "area_name string, weapon_incidents bigint")
    return counted.groupBy("area_name").agg(F.sum("weapon_incidents").alias("weapon_incidents"))


def _event_time(wall_clock: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant with that reading in UTC.

    Watermarks need a time-zone-aware timestamp, but a plain cast would read
    the wall clock in the session's time zone and shift days across midnight.
    Built from the calendar day and the time of day instead, the instant (and
    so every daily window and its date) is the same in any session.
    """
    seconds = (F.unix_date(F.to_date(wall_clock)).cast("long") * 86400
               + F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60
               + F.second(wall_clock))
    return F.timestamp_seconds(seconds)


def streaming_daily_report_counts(spark: SparkSession, folder: str, table_path: str,
                                  checkpoint: str, file_glob: str | None = None,
                                  lateness: str = "2 days",
                                  trigger: dict[str, Any] | None = None,
                                  state_partitions: int | None = STATE_PARTITIONS) -> DataFrame:
    """Reports per report day and area, each day published once closed.

    Event time is the strictly parsed report date; rows whose date does not
    parse carry no event time and are left out.  A day closes when the
    watermark (latest report date seen minus ``lateness``) passes its end;
    rows for a closed day are dropped.
    """
    stream = crime_report_stream(spark, folder, file_glob)
    events = (stream.select(_event_time(parse_report_timestamp("date_rptd")).alias("ts"),
                            F.col("area").alias("area_id"))
              .where(F.col("ts").isNotNull())
              .withWatermark("ts", lateness))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    agg = (events.groupBy(F.window("ts", "1 day").alias("w"), "area_id")
           .agg(F.count(F.lit(1)).alias("reports"))
           .select(day.alias("day"), "area_id", "reports"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    _run(spark, writer, trigger, state_partitions)
    schema = "day date, area_id int, reports bigint"
    return _read_result(spark, table_path, schema)


def _locations(spark: SparkSession, kind: str, state: str | None) -> tuple[str, str]:
    """(table, checkpoint) in the folder ``state``, from which a later run
    resumes, or in a new one."""
    base = (state or fresh_location(spark, kind)).rstrip("/")
    return f"{base}/table", f"{base}/checkpoint"


def _newer_reports(root: str) -> str:
    """The newer report table as a pattern that matches it alone, be it one
    file or a folder of part files."""
    return f"{root.rstrip('/')}/{{{CRIMES_NEW}.parquet}}"


def run_incremental_crime_report_ingest(spark: SparkSession, root: str,
                                        state: str | None = None) -> DataFrame:
    return incremental_crime_report_ingest(
        spark, _newer_reports(root), *_locations(spark, "streaming-ingest", state))


def run_streaming_assault_age_groups(spark: SparkSession, root: str,
                                     state: str | None = None) -> DataFrame:
    return streaming_assault_age_groups(
        spark, _newer_reports(root), *_locations(spark, "streaming-assaults", state))


def run_streaming_closure_rates(spark: SparkSession, root: str,
                                state: str | None = None) -> DataFrame:
    return streaming_closure_rates(
        spark, _newer_reports(root), *_locations(spark, "streaming-closure", state))


def run_streaming_weapon_counts_by_area(spark: SparkSession, root: str,
                                        state: str | None = None) -> DataFrame:
    return streaming_weapon_counts_by_area(
        spark, _newer_reports(root), code_lines(spark, root),
        *_locations(spark, "streaming-weapons", state))


def run_streaming_daily_report_counts(spark: SparkSession, root: str,
                                      state: str | None = None) -> DataFrame:
    return streaming_daily_report_counts(
        spark, _newer_reports(root), *_locations(spark, "streaming-daily", state))
