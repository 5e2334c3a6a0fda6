"""Streaming jobs stopped and restarted: no row lost, none counted twice."""

import os

import pytest
from pyspark.sql import functions as F

from incident_analytics.plans.assaults import assault_age_groups
from incident_analytics.plans.closure import closure_rates_by_area_year
from incident_analytics.sources.tables import read_source
from tests.oracle import normalized
from incident_analytics.schemas import CRIME_SCHEMA
from incident_analytics.streaming import jobs
from incident_analytics.streaming import (
    incremental_crime_report_ingest, streaming_assault_age_groups, streaming_closure_rates,
    streaming_weapon_counts_by_area,
)


def split_into_files(spark, data_dir, folder, parts=3):
    src = read_source(spark, os.path.join(data_dir, "sf0.001"), "crimes_2020_2025")
    chunks = src.withColumn("_p", F.abs(F.hash("dr_no", "status", "date_rptd")) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        chunks.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return src, paths


def move_in(path, inbox, name):
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(inbox, f"{name}.parquet"))


def test_ingest_resumes_exactly_once(spark, data_dir, tmp_path):
    staging, inbox = str(tmp_path / "staging"), str(tmp_path / "inbox")
    os.makedirs(inbox)
    src, parts = split_into_files(spark, data_dir, staging)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    move_in(parts[0], inbox, "a")
    first = incremental_crime_report_ingest(spark, inbox, table, ckpt).count()
    # Rerun with nothing new, then with the remaining files.
    assert incremental_crime_report_ingest(spark, inbox, table, ckpt).count() == first
    move_in(parts[1], inbox, "b")
    move_in(parts[2], inbox, "c")
    out = incremental_crime_report_ingest(spark, inbox, table, ckpt)
    assert out.count() == src.count()
    assert out.drop("source_file").exceptAll(src).count() == 0


def test_running_aggregates_survive_restart(spark, data_dir, tmp_path):
    staging, inbox = str(tmp_path / "staging"), str(tmp_path / "inbox")
    os.makedirs(inbox)
    src, parts = split_into_files(spark, data_dir, staging)
    t1, c1 = str(tmp_path / "t1"), str(tmp_path / "c1")
    t2, c2 = str(tmp_path / "t2"), str(tmp_path / "c2")
    for i, part in enumerate(parts):
        move_in(part, inbox, f"f{i}")
        groups = streaming_assault_age_groups(spark, inbox, t1, c1)
        rates = streaming_closure_rates(spark, inbox, t2, c2)
    assert normalized(groups.collect()) == normalized(assault_age_groups(src).collect())
    assert normalized(rates.collect()) == normalized(closure_rates_by_area_year(src).collect())


def test_state_partitions_fixed_at_start_and_session_untouched(spark, data_dir, tmp_path):
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    src, parts = split_into_files(spark, data_dir, str(tmp_path / "staging"), parts=1)
    move_in(parts[0], inbox, "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    ckpt = str(tmp_path / "ckpt")
    groups = streaming_assault_age_groups(spark, inbox, str(tmp_path / "t"), ckpt,
                                          state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        assert '"spark.sql.shuffle.partitions":"3"' in f.read()
    assert normalized(groups.collect()) == normalized(assault_age_groups(src).collect())


def test_backlog_is_split_into_bounded_batches(spark, data_dir, tmp_path):
    from incident_analytics.streaming.jobs import crime_report_stream
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    src, parts = split_into_files(spark, data_dir, str(tmp_path / "staging"))
    for i, part in enumerate(parts):
        move_in(part, inbox, f"f{i}")
    stream = crime_report_stream(spark, inbox, max_files_per_trigger=1)
    query = (stream.writeStream.format("noop")
             .option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(sizes) == len(parts) and sum(sizes) == src.count()


STREAMED = ("incremental_crime_report_ingest", "streaming_assault_age_groups", "streaming_closure_rates",
            "streaming_weapon_counts_by_area", "streaming_daily_report_counts")


@pytest.mark.parametrize("name", STREAMED)
def test_table_stored_as_folder_gives_the_same_result(spark, data_dir, tmp_path, name):
    root, split = os.path.join(data_dir, "sf0.001"), str(tmp_path / "split")
    for table, parts in (("crimes_2020_2025", 6), ("mo_codes", 1)):
        read_source(spark, root, table).repartition(parts).write.parquet(f"{split}/{table}.parquet")
    run = getattr(jobs, f"run_{name}")
    whole = normalized(run(spark, root).collect())
    assert whole and normalized(run(spark, split).collect()) == whole


@pytest.mark.parametrize("name", STREAMED[:4])
def test_second_run_with_the_same_state_adds_nothing(spark, data_dir, tmp_path, name):
    run = getattr(jobs, f"run_{name}")
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    first = normalized(run(spark, root, state).collect())
    assert normalized(run(spark, root, state).collect()) == first


def test_stream_matches_a_code_list_of_any_size(spark, tmp_path):
    lines = spark.range(30_000).selectExpr("concat(lpad(id, 5, '0'), ' weapon') as value")
    row = {name: None for name in CRIME_SCHEMA.fieldNames()}
    rows = [row | {"dr_no": i, "area_name": "A", "mocodes": codes}
            for i, codes in enumerate(["00007 x", "29999", "30000", None])]
    spark.createDataFrame(rows, CRIME_SCHEMA).write.parquet(str(tmp_path / "in"))
    for _ in range(2):
        out = streaming_weapon_counts_by_area(spark, str(tmp_path / "in"), lines, str(tmp_path / "table"),
                                              str(tmp_path / "checkpoint"))
        assert [tuple(r) for r in out.collect()] == [("A", 2)]
