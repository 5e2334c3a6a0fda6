"""Comparisons against plain versions.  All reports are made up for the test."""

import contextlib
import datetime as dt
import math
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from incident_analytics.operators import report_links
from incident_analytics.plans.comparisons import (
    closure_odds_by_area, crime_income_correlation, linked_crime_series,
)
from incident_analytics.schemas import CENSUS_SCHEMA, CRIMES_OLD, INCOME_SCHEMA
from tests.test_plans import crimes_of


def tagged(spark, rows):
    return crimes_of(spark, rows).withColumn("source_file", F.lit(CRIMES_OLD))


def test_closure_odds_minimise_the_penalised_loss(spark):
    draw = random.Random(1)
    rows = [{"dr_no": i, "area": draw.randrange(1, 5), "crm_cd": draw.randrange(6), "date_rptd":
             f"01/08/{draw.randrange(2015, 2019)} 12:00:00 AM"} for i in range(900)]
    for row in rows:
        row["status"] = "AA" if draw.random() < (row["area"] + row["crm_cd"]) / 12 else draw.choice(["IC", "UNK", None])
    odd = [{"area": None, "crm_cd": 1, "status": "AA", "date_rptd": rows[0]["date_rptd"]}, {"area": 9, "crm_cd": 1, "date_rptd": "n/a"}]
    columns = [(r["area"] - 1, 4 + r["crm_cd"], 10 + int(r["date_rptd"][6:10]) - 2015) for r in rows]
    x = np.zeros((len(rows), 15))
    x[:, 14] = 1
    for row, held in zip(x, columns):
        row[list(held)] = 1
    y, beta, penalty = np.array([r["status"] == "AA" for r in rows]), np.zeros(15), np.diag([1.0] * 14 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ beta)
    found = {r.area_id: r for r in closure_odds_by_area(crimes_of(spark, rows + odd)).collect()}
    assert {a: r.odds_ratio for a, r in found.items()} == pytest.approx({a + 1: math.exp(beta[a]) for a in range(4)}, rel=1e-3)
    assert all(r.cases == sum(q["area"] == a for q in rows) for a, r in found.items())
    closed = [r | {"status": "AA"} for r in rows]
    assert {r.odds_ratio for r in closure_odds_by_area(crimes_of(spark, closed)).collect()} == {1.0}
    assert closure_odds_by_area(crimes_of(spark, odd)).count() == 0


def test_correlation_equals_that_of_all_zip_codes(spark):
    draw = random.Random(2)
    census = [(z, draw.choice([0, 50, 100, 100]), 30.0, 1, 1, 1, draw.choice([0.0, 2.0, 2.5])) for z in range(30)]
    income = [(z, f"c{i}", draw.choice(["$10,000", "$20,000", "$35,000", "---"])) for z in range(28) for i in range(draw.randrange(3))]
    reports = [{"dr_no": i, "crm_cd": draw.choice([1, 1, 2, 3, None])} for i in range(200)] + [{"dr_no": 900, "crm_cd": 7}]
    places = [(i, draw.choice([*range(30), None])) for i in range(200) for _ in range(draw.randrange(3))]
    parsed = {z: [float(t[1:].replace(",", "")) for zz, _, t in income if zz == z and t != "---"] for z in range(30)}
    per_person = {z: sum(parsed[z]) / len(parsed[z]) / size for z, people, *_, size in census if people and size and parsed[z]}
    people = {row[0]: row[1] for row in census}
    expected = {}
    for code in (1, 2, 3, 7):
        pairs = {(i, z) for i, z in places if reports[i]["crm_cd"] == code and z in per_person}
        rates = pd.Series({z: sum(zz == z for _, zz in pairs) / people[z] for z in per_person})
        ranks = rates.rank(), pd.Series(per_person).rank()
        expected[code] = (len(pairs), None if rates.nunique() == 1 else ranks[0].corr(ranks[1]))
    found = crime_income_correlation(
        tagged(spark, reports), spark.createDataFrame(places, "dr_no long, zip_code int"),
        spark.createDataFrame([dict(zip(("zip_code", "total_population", "median_age", "total_males", "total_females",
                                         "total_households", "average_household_size"), row)) for row in census], CENSUS_SCHEMA),
        spark.createDataFrame(income, INCOME_SCHEMA)).collect()
    assert {r.crime_code: r.incidents for r in found} == {code: n for code, (n, _) in expected.items()}
    for r in found:
        assert r.income_correlation == (None if expected[r.crime_code][1] is None else pytest.approx(expected[r.crime_code][1]))


def test_series_equal_those_of_all_pairs(spark):
    draw, start = random.Random(3), dt.date(2019, 12, 1)
    rows = [{"dr_no": i, "crm_cd": draw.choice([1, 1, 2, None]), "lat": 34 + draw.randrange(60) / 800, "lon": -118 + draw.randrange(60) / 800,
             "date_occ": f"{start + dt.timedelta(draw.randrange(150)):%m/%d/%Y} 12:00:00 AM",
             "mocodes": " ".join(draw.choices("abcdefgh", k=draw.randrange(5)))} for i in range(260)]
    rows += [{"dr_no": 900, "crm_cd": 1, "lat": 0.0, "lon": 0.0, "date_occ": rows[0]["date_occ"], "mocodes": "a b c d"}]

    def linked(r, s):
        days = abs((dt.datetime.strptime(r["date_occ"][:10], "%m/%d/%Y") - dt.datetime.strptime(s["date_occ"][:10], "%m/%d/%Y")).days)
        a, b, c, d = (math.radians(v) for v in (r["lat"], r["lon"], s["lat"], s["lon"]))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return (r["crm_cd"] == s["crm_cd"] is not None and days <= 30 and len(set(r["mocodes"].split()) & set(s["mocodes"].split())) >= 2
                and 2 * 6371.0 * math.asin(min(1, math.sqrt(h))) <= 2)

    links = [(r["dr_no"], s["dr_no"]) for r in rows[:-1] for s in rows[:-1] if r["dr_no"] < s["dr_no"] and linked(r, s)]
    root = {i: i for pair in links for i in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = linked_crime_series(tagged(spark, rows)).collect()
    assert {r.dr_no: (r.series_id, r.series_reports, r.crime_code) for r in found} == {
        i: (first, list(root.values()).count(first), rows[i]["crm_cd"]) for i, first in root.items()}
    assert len(found) == len(root) > 40 and len(set(root.values())) > 5


def test_series_take_little_disk_for_reports_with_many_codes(spark):
    rows = [{"dr_no": i, "crm_cd": 1, "lat": 34 + i / 10_000, "lon": -118.0, "date_occ": "12/01/2019 12:00:00 AM",
             "mocodes": " ".join(str(1000 + (i + k) % 150) for k in range(60))} for i in range(150)]
    folders = [Path(f.getPath()) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def on_disk():
        # Spark may delete a file meanwhile.
        return {f for folder in folders for f in folder.glob("*/shuffle_*.data")}

    before, sizes = on_disk(), {}
    with ThreadPoolExecutor(1) as pool:
        found = pool.submit(linked_crime_series(tagged(spark, rows)).collect)
        while not found.done():
            for f in on_disk() - before:
                with contextlib.suppress(FileNotFoundError):
                    sizes[f] = f.stat().st_size
            time.sleep(0.05)
    assert {(r.series_id, r.series_reports) for r in found.result()} == {(0, 150)}
    assert sum(sizes.values()) < 1_000_000


@pytest.mark.parametrize("at_once", [5, 1 << 20])
def test_links_of_a_crowded_block_equal_those_of_all_pairs(monkeypatch, at_once):
    monkeypatch.setattr(report_links, "_AT_ONCE", at_once)
    for seed in range(30):
        draw = np.random.default_rng(seed)
        n, spread = int(draw.integers(1, 150)), draw.choice([0.03, 0.06, 0.15])
        number, crime, day = draw.permutation(n) * 7, draw.integers(1, 3, n), draw.integers(0, 150, n)
        # Two crowds at about the greatest distance, and single reports.
        lat = np.where(draw.random(n) < 0.6, draw.choice([34.0, 34.0179, 34.0181], n), 34 + draw.random(n) * spread)
        lon = np.where(draw.random(n) < 0.6, -118.0, -118 + draw.random(n) * spread)
        codes = [sorted(draw.choice(list("abcdefg"), draw.integers(2, 5), replace=False)) for _ in range(n)]
        la, lo = np.radians(lat), np.radians(lon)
        h = np.sin((la[:, None] - la) / 2) ** 2 + np.cos(la[:, None]) * np.cos(la) * np.sin((lo[:, None] - lo) / 2) ** 2
        common = np.array([[len(set(a) & set(b)) for b in codes] for a in codes])
        linked = ((2 * 6371.0 * np.arcsin(np.sqrt(h)) <= 2) & (abs(day[:, None] - day) <= 30) & (common >= 2)
                  & (crime[:, None] == crime))
        part = number.copy()
        for _ in range(n):
            part = np.where(linked, part, part.max()).min(axis=1)
        expected = {(int(number[i]), int(crime[i]), int(part[i])) for i in range(n) if linked[i].sum() > 1}
        found = report_links.link_reports(pa.table({
            "dr_no": number, "crm_cd": crime.astype("int32"), "lat": lat, "lon": lon, "day": day.astype("int32"),
            "codes": [" ".join(c) for c in codes]}), 2.0, 30).to_pylist()
        assert {tuple(r.values()) for r in found} == expected and len(found) == len(expected)
