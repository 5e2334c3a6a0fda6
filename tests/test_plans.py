"""Analyses on small hand-made tables (reports, MO code lines and stations
made up for the test) and plan-shape checks on the test data."""

import os

import pytest
from pyspark.sql import Row

from incident_analytics.plans import assaults, closure, weapons
from incident_analytics.schemas import CRIME_SCHEMA
from incident_analytics.sources.tables import crime_reports, read_source
from tests.oracle import normalized


def crimes_of(spark, rows):
    """Crime reports made up for the test: only the given fields set, the rest NULL."""
    full = [Row(**{f.name: r.get(f.name) for f in CRIME_SCHEMA.fields}) for r in rows]
    return spark.createDataFrame(full, CRIME_SCHEMA)


def test_assault_groups_edges(spark):
    ages = [None, -1, 0, 17, 18, 24, 25, 64, 65, 120]
    rows = [{"dr_no": i, "crm_cd_desc": "AGGRAVATED ASSAULT", "vict_age": a}
            for i, a in enumerate(ages)]
    rows += [{"dr_no": 90, "crm_cd_desc": "Aggravated assault", "vict_age": 30},
             {"dr_no": 91, "crm_cd_desc": None, "vict_age": 30},
             {"dr_no": 92, "crm_cd_desc": "PARTNER - AGGRAVATED ASSAULT", "vict_age": 30}]
    df = crimes_of(spark, rows)
    got = [tuple(r) for r in assaults.assault_age_groups(df).collect()]
    assert got == [("Adults", 3), ("Children", 2), ("Elderly", 2), ("Youngsters", 2)]
    all_ages = dict(tuple(r) for r in assaults.assault_age_groups(df, min_age=None).collect())
    assert all_ages["Children"] == 3


def test_top_closure_rate_rules(spark):
    statuses = ["AA", "IC", "UNK", "ZZ", None]
    rows = [{"dr_no": i, "date_rptd": "01/08/2020 12:00:00 AM", "area_name": "A", "status": s}
            for i, s in enumerate(statuses)]
    df = crimes_of(spark, rows)
    r = closure.top_closure_areas(df).collect()[0]
    assert (r["year"], r["area_name"], r["closed_rate"], r["rank"]) == (2020, "A", 0.4, 1)
    lenient = closure.top_closure_areas_lenient(df).collect()[0]
    assert lenient["closed_rate"] == 0.6


def test_sql_and_dataframe_forms_agree(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.001")
    a = closure.run_top_closure_areas(spark, root).collect()
    b = closure.run_top_closure_areas_sql(spark, root).collect()
    assert a == b


def test_results_do_not_depend_on_file_split(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    both = crime_reports(spark, root)
    one = both.repartition(3)
    a = normalized(weapons.weapon_station_distance(
        both, read_source(spark, root, "police_stations"),
        read_source(spark, root, "mo_codes")).collect())
    b = normalized(weapons.weapon_station_distance(
        one, read_source(spark, root, "police_stations"),
        read_source(spark, root, "mo_codes")).collect())
    assert a == b


def test_weapon_distance_filter_example(spark):
    lines = spark.createDataFrame([("0100 Suspect had a gun",), ("0101 knife",)], "value string")
    stations = spark.createDataFrame([(1, "X", "loc", 7, -118.0, 34.0)],
                                     "fid int, division string, location string, prec int, "
                                     "x double, y double")
    pts = [(34.0, -118.0), (35.0, -118.0), (0.0, 0.0), (None, None)]
    crimes = crimes_of(spark, [{"dr_no": i, "area": 7, "area_name": "A", "mocodes": "0100",
                                "lat": a, "lon": b} for i, (a, b) in enumerate(pts)]
                       + [{"dr_no": 9, "area": 7, "area_name": "A", "mocodes": "0101",
                           "lat": 34.0, "lon": -118.0}])
    f = weapons.weapon_station_distance(crimes, stations, lines).collect()[0]
    assert f["incidents"] == 2 and f["avg_distance_km"] == pytest.approx(55.5975, abs=1e-4)
    u = weapons.weapon_station_distance(crimes, stations, lines,
                                        valid_coords_only=False).collect()[0]
    assert u["incidents"] == 4 and u["avg_distance_km"] == pytest.approx(4221.8981, abs=1e-4)


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_assault_filter_pushed_and_native(spark, data_dir):
    df = assaults.run_assault_age_groups(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "StringContains(crm_cd_desc,AGGRAVATED ASSAULT)" in plan
    assert "Python" not in plan


def test_plan_weapon_distance_broadcasts_and_prunes(spark, data_dir):
    df = weapons.run_weapon_station_distance(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<area:int,area_name:string,mocodes:string,lat:double,lon:double>" \
        in plan
    assert "GreaterThan(lat,10.0)" in plan


def test_plan_top_closure_limits_per_group(spark, data_dir):
    df = closure.run_top_closure_areas(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("module,name", [
    ("counts", "area_incident_counts"), ("closure", "closure_rates_by_area_year"),
    ("mo_codes", "mo_code_frequencies"),
    ("weapons", "weapon_share_by_area"),
    ("profiles", "area_crime_mix"), ("profiles", "repeat_incident_locations"),
    ("counts", "report_delay_by_crime_type"), ("closure", "closure_rate_change_by_area"),
    ("weapons", "weapon_incidents_by_month"),
])
def test_plan_combines_map_side(spark, data_dir, module, name):
    import importlib
    mod = importlib.import_module(f"incident_analytics.plans.{module}")
    df = getattr(mod, f"run_{name}")(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(df)
    assert "partial_" in plan
    assert "Python" not in plan


def test_plan_top_k_reports_never_sort_globally(spark, data_dir):
    from incident_analytics.plans import profiles
    root = os.path.join(data_dir, "sf0.001")
    assert "WindowGroupLimit" in plan_of(profiles.run_area_crime_mix(spark, root))
    locations = plan_of(profiles.run_repeat_incident_locations(spark, root))
    assert "TakeOrderedAndProject" in locations
