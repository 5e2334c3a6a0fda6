"""Analyses with no exact SQL statement, checked against brute force."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from incident_analytics.plans import counts, weapons
from incident_analytics.sources.tables import crime_reports
from incident_analytics.streaming.jobs import streaming_daily_report_counts
from tests.oracle import duckdb_rows

FOLDERS = ["sf0.001", "odd"]


def root_of(data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    return root


def within_rank(values, got, p, tol=0.01):
    """True when ``got`` is one of ``values`` whose rank lies within tol*n of p*n."""
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < got)
    hi = sum(1 for x in xs if x <= got)
    return got in xs and lo - tol * n <= p * n <= hi + tol * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_reports(spark, data_dir, folder):
    root = root_of(data_dir, folder)
    _, exact = duckdb_rows(
        "SELECT area_name, COUNT(DISTINCT dr_no), COUNT(*) FROM (SELECT * FROM crimes_2010_2019 "
        "UNION ALL SELECT * FROM crimes_2020_2025) GROUP BY area_name", root)
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["area_name"]: (r["distinct_reports"], r["rows"])
           for r in counts.run_approx_distinct_reports_by_area(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (d, n) in want.items():
        assert got[k][1] == n
        assert abs(got[k][0] - d) <= (5 if d < 100 else 0.05 * d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distance_quantiles(spark, data_dir, folder):
    root = root_of(data_dir, folder)
    pairs = weapons.weapon_station_pairs(
        crime_reports(spark, root), spark.read.parquet(f"{root}/police_stations.parquet"),
        spark.read.parquet(f"{root}/mo_codes.parquet")).collect()
    by_area = defaultdict(list)
    for r in pairs:
        by_area[r["area_name"]].append(r["distance_km"])
    got = weapons.run_approx_distance_quantiles_by_area(spark, root).collect()
    assert {r["area_name"] for r in got} == set(by_area)
    for r in got:
        values = by_area[r["area_name"]]
        assert r["incidents"] == len(values)
        assert within_rank(values, r["p50_km"], 0.5) and within_rank(values, r["p90_km"], 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_delay_quantiles(spark, data_dir, folder):
    root = root_of(data_dir, folder)
    rows = [tuple(r) for r in counts.report_delays(crime_reports(spark, root)).collect()]
    by_area = defaultdict(list)
    for a, d in rows:
        by_area[a].append(d)
    got = counts.run_report_delay_quantiles(spark, root).collect()
    assert {r["area_id"] for r in got} == set(by_area)
    for r in got:
        values = by_area[r["area_id"]]
        assert r["reports"] == len(values)
        for p, name in ((0.25, "p25_days"), (0.5, "p50_days"), (0.75, "p75_days"),
                        (0.99, "p99_days")):
            assert within_rank(values, r[name], p), (r["area_id"], name)


def newest_by_rule(rows):
    def key(r):
        text = r["date_rptd"] or ""
        try:
            stamp = dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
            if len(text) != 22:
                stamp = dt.datetime.min
        except ValueError:
            stamp = dt.datetime.min
        closed = 0 if r["status"] in (None, "IC", "UNK") else 1
        return (r["source_file"] == "crimes_2020_2025", stamp, closed)
    return max(rows, key=key)


def test_daily_counts_close_days_and_drop_late_rows(spark, tmp_path):
    from incident_analytics.schemas import CRIME_SCHEMA
    from pyspark.sql import Row
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def batch(name, rows):
        full = [Row(**{f.name: r.get(f.name) for f in CRIME_SCHEMA.fields}) for r in rows]
        spark.createDataFrame(full, CRIME_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        for f in os.listdir(tmp_path / name):
            if f.endswith(".parquet"):
                os.rename(tmp_path / name / f, inbox / f"{name}.parquet")

    # Report dates invented for the test: two days in January, then a jump.
    batch("b1", [{"dr_no": 1, "date_rptd": "01/01/2024 12:00:00 AM", "area": 1},
                 {"dr_no": 2, "date_rptd": "01/01/2024 12:00:00 AM", "area": 1},
                 {"dr_no": 3, "date_rptd": "01/02/2024 12:00:00 AM", "area": 2},
                 {"dr_no": 4, "date_rptd": "n/a", "area": 2}])
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    streaming_daily_report_counts(spark, str(inbox), table, ckpt, lateness="1 day")
    batch("b2", [{"dr_no": 5, "date_rptd": "01/10/2024 12:00:00 AM", "area": 1}])
    streaming_daily_report_counts(spark, str(inbox), table, ckpt, lateness="1 day")
    # A row for a day that has already closed arrives late and is dropped.
    batch("b3", [{"dr_no": 6, "date_rptd": "01/01/2024 12:00:00 AM", "area": 1},
                 {"dr_no": 7, "date_rptd": "01/12/2024 12:00:00 AM", "area": 3}])
    out = streaming_daily_report_counts(spark, str(inbox), table, ckpt, lateness="1 day")
    got = sorted((r["day"], r["area_id"], r["reports"]) for r in out.collect())
    assert got == [(dt.date(2024, 1, 1), 1, 2), (dt.date(2024, 1, 2), 2, 1),
                   (dt.date(2024, 1, 10), 1, 1)]


def test_daily_counts_do_not_depend_on_the_session_time_zone(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F
    from incident_analytics.functions import parse_report_date
    from incident_analytics.sources.tables import read_source
    root = root_of(data_dir, "sf0.001")
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    results = []
    try:
        for i, zone in enumerate(["UTC", "America/Los_Angeles"]):
            spark.conf.set(key, zone)
            out = streaming_daily_report_counts(spark, root, str(tmp_path / f"t{i}"),
                                                str(tmp_path / f"c{i}"),
                                                "crimes_2020_2025.parquet")
            results.append(sorted(tuple(r) for r in out.collect()))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1] and results[0]
    src = read_source(spark, root, "crimes_2020_2025")
    batch = {(r["day"], r["area_id"]): r["n"] for r in
             src.select(parse_report_date("date_rptd").alias("day"), F.col("area").alias("area_id"))
             .where(F.col("day").isNotNull()).groupBy("day", "area_id").count()
             .withColumnRenamed("count", "n").collect()}
    for day, area, reports in results[0]:
        assert batch[(day, area)] == reports
