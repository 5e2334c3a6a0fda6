"""Operators, including the paths taken when a dimension is too large to
broadcast or inline, checked against brute-force answers."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from incident_analytics.operators import (
    approx_quantiles_by, exact_median_by, flag_any_token, join_dimension,
    previous_step_value, rate_by, row_counts, semi_join_tokens, split_by_repeats, top_k_per_group,
    union_all,
)
from incident_analytics.sources.files import query_views
from incident_analytics.functions import tokenize


@pytest.fixture(scope="module")
def token_rows(spark):
    return spark.createDataFrame(
        [(1, "0100 0200"), (2, "10100"), (3, "100"), (4, ""), (5, None), (6, "0100 0100"),
         (6, "0100 0100"), (7, " 0300  0200 ")], "id int, codes string")


@pytest.fixture(scope="module")
def lookup(spark):
    # 0999 occurs in no row, so the occurring set (0100, 0200) is smaller.
    return spark.createDataFrame([("0100",), ("0200",), ("0200",), ("0999",)], "code string")


@pytest.mark.parametrize("max_inline", [1000, 2, 1, 0])
def test_flag_any_token_whole_tokens(spark, token_rows, lookup, max_inline):
    out = flag_any_token(token_rows, tokenize("codes"), lookup, "code", "hit", max_inline)
    got = sorted((r["id"], r["hit"]) for r in out.collect())
    assert got == [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (6, 1), (6, 1), (7, 1)]


@pytest.mark.parametrize("max_inline", [1000, 1, 0])
def test_semi_join_keeps_each_row_once(spark, token_rows, lookup, max_inline):
    out = semi_join_tokens(token_rows, tokenize("codes"), lookup, "code", max_inline)
    assert sorted(r["id"] for r in out.collect()) == [1, 6, 6, 7]


@pytest.mark.parametrize("largest", ["10m", "-1"])
def test_join_dimension_same_rows_either_strategy(spark, largest):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", largest)
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (9, "c"), (None, "d")], "k int, v string")
    dim = spark.createDataFrame([(1, 10.0), (2, 20.0), (2, 21.0)], "p int, x double")
    out = join_dimension(fact, dim, F.col("k") == F.col("p"))
    assert sorted((r["v"], r["x"]) for r in out.collect()) == [("a", 10.0), ("b", 20.0),
                                                               ("b", 21.0)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastHashJoin" in plan) == (largest != "-1")


def test_repeated_keys_are_split_off(spark):
    rows = [(i, "a") for i in range(500)] + [(7, "b"), (None, "c"), (None, "c"), (900, None)]
    single, others = split_by_repeats(spark.createDataFrame(rows, "k int, v string"), "k")
    assert single.columns == ["k", "v"]
    found, rest = [tuple(r) for r in single.collect()], [tuple(r) for r in others.collect()]
    assert sorted(found + rest, key=str) == sorted(rows, key=str) and len(found) > 490
    assert {(7, "a"), (7, "b"), (None, "c")} <= set(rest)


def test_views_of_the_session_survive_a_query(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("numbers")
    found = query_views(spark, "SELECT sum(x) AS total FROM numbers -- all", numbers=spark.range(5).toDF("x"))
    assert found.collect()[0]["total"] == 10 and spark.table("numbers").count() == 1
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("_numbers")] == []


def brute_medians(rows):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    out = {}
    for g, vs in groups.items():
        present = [v for v in vs if v is not None]
        out[g] = (statistics.median(present) if present else None, len(vs))
    return out


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # A hot group with many repeated values, a skewed long tail, odd and even
    # counts, a NULL key, NULL values and a group with only NULL values.
    rows += [("hot", float(rnd.choice([1, 2, 2, 3, 1000]))) for _ in range(3001)]
    rows += [("tail", rnd.expovariate(0.01)) for _ in range(2000)]
    rows += [("odd", float(i)) for i in (5, 1, 3)]
    rows += [("even", float(i)) for i in (4, 1, 3, 2)]
    rows += [(None, 7.5), (None, 2.5), ("nulls", None), ("mixed", None), ("mixed", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    # Few buckets and few final candidates force several narrowing rounds.
    out = exact_median_by(df, ["g"], "v", buckets=4, final_candidates=10)
    got = {r["g"]: (r["median"], r["n"]) for r in out.collect()}
    want = brute_medians(rows)
    assert set(got) == set(want)
    for g, (m, n) in want.items():
        assert got[g][1] == n
        assert got[g][0] == (pytest.approx(m, rel=1e-12) if m is not None else None)


def test_approx_quantiles_rank_error(spark):
    rows = [("a", float(i)) for i in range(1, 10001)]
    out = approx_quantiles_by(spark.createDataFrame(rows, "g string, v double"), ["g"], "v",
                              [0.5, 0.9], ["p50", "p90"]).collect()[0]
    assert abs(out["p50"] - 5000) <= 100 and abs(out["p90"] - 9000) <= 100
    assert out["n"] == 10000


def test_rate_by_and_top_k_ties(spark):
    rows = [("y", area, closed) for area in ("D", "C", "B", "A") for closed in (1, 0)]
    df = spark.createDataFrame(rows, "year string, area string, closed int")
    rates = rate_by(df, ["year", "area"], "closed")
    top = top_k_per_group(rates, ["year"], [F.col("rate").desc(), F.col("area").asc()], 3)
    assert [(r["area"], r["rank"]) for r in top.orderBy("rank").collect()] == [
        ("A", 1), ("B", 2), ("C", 3)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_previous_step_value(spark):
    df = spark.createDataFrame([(1, 2010, 5), (1, 2011, 7), (1, 2013, 2), (2, 2011, 1)],
                               "a int, y int, n long")
    out = previous_step_value(df, ["a"], "y", "n", "prev")
    got = sorted((r["a"], r["y"], r["prev"]) for r in out.collect())
    assert got == [(1, 2010, None), (1, 2011, 5), (1, 2013, None), (2, 2011, None)]


def test_row_counts_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    r = row_counts(df).collect()[0]
    assert (r["total_rows"], r["distinct_rows"]) == (3, 2)


def test_union_all_by_position(spark):
    a = spark.createDataFrame([(1, "x")], "`AREA ` int, name string")
    b = spark.createDataFrame([(1, "x")], "AREA int, name string")
    out = union_all(a, b)
    assert out.columns == ["AREA ", "name"] and out.count() == 2


def test_nearest_by_cells_matches_brute_force(spark):
    from incident_analytics.operators.nearest import nearest_by_cells, nearest_inline
    rnd = random.Random(3)
    refs = [(rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for _ in range(60)]
    refs += [(33.9 + rnd.random() / 5, -118.4 + rnd.random() / 5) for _ in range(40)]
    rows = [(i, rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(150)]
    rows += [(1000 + i, 33.8 + rnd.random() / 3, -118.5 + rnd.random() / 3) for i in range(150)]
    rows += [(5000, None, None)]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    ref = spark.createDataFrame(refs, "slat double, slon double")
    grid = nearest_by_cells(df, ref, "lat", "lon", "slat", "slon", "d")
    inline = df.withColumn("d", nearest_inline(F.col("lat"), F.col("lon"), refs))
    got = {r["id"]: r["d"] for r in grid.collect()}
    want = {r["id"]: r["d"] for r in inline.collect()}
    assert got.keys() == want.keys() and got[5000] is None
    for k, v in want.items():
        if v is not None:
            assert got[k] == pytest.approx(v, rel=1e-9)


def test_nearest_by_cells_with_clustered_sites(spark):
    """Hundreds of sites packed into one city-sized patch, repeated sites,
    and rows near and far: still exact, with a small per-cube bound forcing
    fine first cubes and several widening rounds."""
    from incident_analytics.operators.nearest import nearest_by_cells, nearest_inline
    rnd = random.Random(11)
    refs = [(34.0 + rnd.random() / 10, -118.3 + rnd.random() / 10) for _ in range(300)]
    refs += refs[:20]
    rows = [(i, 34.0 + rnd.random() / 8, -118.3 + rnd.random() / 8) for i in range(120)]
    rows += [(500 + i, rnd.uniform(-60, 60), rnd.uniform(-180, 180)) for i in range(40)]
    rows += [(900, 34.05, -118.25), (901, 34.05, -118.25)]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    ref = spark.createDataFrame(refs, "slat double, slon double")
    grid = nearest_by_cells(df, ref, "lat", "lon", "slat", "slon", "d", max_per_cube=4)
    inline = df.withColumn("d", nearest_inline(F.col("lat"), F.col("lon"), refs))
    got = {r["id"]: r["d"] for r in grid.collect()}
    want = {r["id"]: r["d"] for r in inline.collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_nearest_inline_unrolled_and_looped_agree(spark):
    from incident_analytics.operators.nearest import UNROLL_LIMIT, nearest_inline
    rnd = random.Random(7)
    many = [(rnd.uniform(30, 40), rnd.uniform(-120, -110)) for _ in range(UNROLL_LIMIT + 1)]
    df = spark.createDataFrame([(1, 34.0, -118.0), (2, None, None), (3, 35.5, -115.2)],
                               "id int, lat double, lon double")
    lat, lon = F.col("lat"), F.col("lon")
    looped = {r["id"]: r["d"] for r in df.withColumn("d", nearest_inline(lat, lon, many)).collect()}
    small = many[:UNROLL_LIMIT]
    unrolled = {r["id"]: r["d"] for r in df.withColumn("d", nearest_inline(lat, lon, small)).collect()}
    one = {r["id"]: r["d"] for r in df.withColumn("d", nearest_inline(lat, lon, many[:1])).collect()}
    assert looped[2] is None and unrolled[2] is None and one[2] is None
    for i in (1, 3):
        assert unrolled[i] >= looped[i] - 1e-9
        assert one[i] >= unrolled[i] - 1e-9
    # The extra point is the only difference between the two lists.
    extra = nearest_inline(lat, lon, many[UNROLL_LIMIT:])
    direct = {r["id"]: r["d"] for r in df.withColumn("d", extra).collect()}
    for i in (1, 3):
        assert looped[i] == pytest.approx(min(unrolled[i], direct[i]), rel=1e-12)


def test_nearest_by_cells_without_sites(spark):
    from incident_analytics.operators.nearest import nearest_by_cells
    df = spark.createDataFrame([(1, 34.0, -118.0)], "id int, lat double, lon double")
    ref = spark.createDataFrame([(None, None)], "slat double, slon double")
    assert [r["d"] for r in nearest_by_cells(df, ref, "lat", "lon", "slat", "slon",
                                             "d").collect()] == [None]


def test_nearest_station_paths_agree(spark, data_dir):
    import os
    from incident_analytics.plans.weapons import nearest_station_distance
    from incident_analytics.sources.tables import crime_reports, read_source
    from tests.oracle import normalized
    root = os.path.join(data_dir, "sf0.001")
    args = (crime_reports(spark, root), read_source(spark, root, "police_stations"),
            read_source(spark, root, "mo_codes"))
    a = normalized(nearest_station_distance(*args).collect())
    b = normalized(nearest_station_distance(*args, max_inline=0).collect())
    assert a == b


def test_filters(spark):
    from incident_analytics.operators import (
        filter_contains, filter_keywords, filter_range, filter_valid_coords,
    )
    df = spark.createDataFrame(
        [(1, "AGGRAVATED ASSAULT", "Handgun", 34.0, -118.0),
         (2, "Aggravated assault", "knife", 0.0, 0.0),
         (3, None, None, None, None),
         (-1, "PARTNER - AGGRAVATED ASSAULT", "has begun", 35.0, -118.5)],
        "`AREA ` int, d string, m string, lat double, lon double")
    assert [r[0] for r in filter_contains(df, "d", "AGGRAVATED ASSAULT").collect()] == [1, -1]
    assert sorted(r[0] for r in filter_keywords(df, "m", ["weapon", "gun"]).collect()) == [-1, 1]
    assert sorted(r[0] for r in filter_range(df, "`AREA `", lo=0).collect()) == [1, 2, 3]
    assert sorted(r[0] for r in filter_valid_coords(df, ("lat", "lon")).collect()) == [-1, 1]


def test_exact_median_hot_group_default_settings(spark):
    import numpy as np
    n = 300_001
    ids = np.arange(n, dtype=np.int64)
    values = ((ids * 7919) % 100_003).astype(np.float64) / 7.0
    df = (spark.range(n)
          .select(F.when(F.col("id") % 50 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("g"),
                  (((F.col("id") * 7919) % 100_003).cast("double") / 7.0).alias("v")))
    got = {r["g"]: (r["median"], r["n"]) for r in exact_median_by(df, ["g"], "v").collect()}
    hot = values[ids % 50 != 0]
    small = values[ids % 50 == 0]
    assert got["hot"] == (pytest.approx(float(np.median(hot)), rel=1e-12), len(hot))
    assert got["small"] == (pytest.approx(float(np.median(small)), rel=1e-12), len(small))
