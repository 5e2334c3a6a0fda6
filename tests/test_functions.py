"""Column expressions on small hand-made inputs, including dirty values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incident_analytics.functions import (
    age_group, contains_any, haversine_km, is_closed, loose_year, matched_keywords,
    parse_currency, parse_report_timestamp, report_year, round_half_up, safe_ratio,
    split_code_line, strip_text, tokenize, valid_point,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strict_report_timestamp(spark):
    texts = ["01/08/2020 12:00:00 AM", "01/08/2020 12:30:00 PM", "03/06/2014 01:05:09 PM",
             "1/8/2020 12:00:00 AM", "01/08/2020", "2013-05-27", "n/a", " 01/08/2020 12:00:00 AM",
             "02/30/2020 12:00:00 AM", "01/08/2020 00:00:00 AM", "01/08/2020 13:00:00 PM", None]
    got = values_of(one_col(spark, texts), parse_report_timestamp("v"))
    assert got[:3] == [dt.datetime(2020, 1, 8, 0, 0), dt.datetime(2020, 1, 8, 12, 30),
                       dt.datetime(2014, 3, 6, 13, 5, 9)]
    assert got[3:] == [None] * 9


def test_report_timestamp_is_timestamp_ntz(spark):
    df = one_col(spark, ["01/08/2020 12:00:00 AM"]).select(parse_report_timestamp("v").alias("t"))
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_report_year_and_loose_year(spark):
    df = one_col(spark, ["06/14/2012 12:00:00 AM", "6/14/2012 12:00:00 AM", "2013-05-27",
                         "n/a", "  7/01/2015  ", None, "1/2/x 1"])
    assert values_of(df, report_year("v")) == [2012, None, None, None, None, None, None]
    assert values_of(df, loose_year("v")) == [2012, 2012, None, None, 2015, None, None]


def test_loose_year_fields(spark):
    # Dates made up for the test: only the third '/' field of the first word counts.
    texts = ["//2012", "a/b/2012x", "1/2/3/4", "1/2", "x/y/7/", "1/2/ 2012", "1 /2/2012",
             "\t1/2/3", "01/08/2020\t12:00:00 AM", "1/2/99999999999", "1/2/0012", "", "   "]
    want = [2012, None, 3, None, 7, None, None, 3, 2020, None, 12, None, None]
    assert values_of(one_col(spark, texts), loose_year("v")) == want


def test_tokenize(spark):
    df = one_col(spark, ["0344  1822 ", "0100 0100", "", "   ", None, "\t0400\t0500"])
    assert values_of(df, tokenize("v")) == [["0344", "1822"], ["0100", "0100"], [], [], None,
                                           ["0400", "0500"]]


def test_split_code_line(spark):
    df = one_col(spark, ["0100 Suspect had a gun", "0199", "", "0112  Other posed", "0109 x   \r",
                         "0200\tTab"])
    code, desc = split_code_line("v")
    assert [tuple(r) for r in df.select(code, desc).collect()] == [
        ("0100", "Suspect had a gun"), ("0199", None), ("", None), ("0112", " Other posed"),
        ("0109", "x   \r"), ("0200\tTab", None)]


def test_parse_currency(spark):
    df = one_col(spark, ["$36,000", "36000", " $41,250 ", "---", "$250,001+", "", None, "12.5"])
    assert values_of(df, parse_currency("v")) == [36000.0, 36000.0, 41250.0, None, None, None,
                                                  None, 12.5]


def test_safe_ratio_and_rounding(spark):
    df = spark.createDataFrame([(36000.0, 2.5), (36000.0, 0.0), (None, 2.0), (1.0, 64.0)],
                               "a double, b double")
    assert values_of(df, safe_ratio("a", "b")) == [14400.0, None, None, 1 / 64]
    r = one_col(spark, [0.125, 1 / 64], "double")
    assert values_of(r, round_half_up("v", 2)) == [0.13, 0.02]
    assert values_of(r, round_half_up("v", 5)) == [0.125, 0.01563]


def test_age_group_boundaries(spark):
    ages = [None, -1, 0, 17, 18, 24, 25, 64, 65, 120]
    got = values_of(one_col(spark, ages, "int"), age_group("v"))
    assert got == [None, "Children", "Children", "Children", "Youngsters", "Youngsters",
                   "Adults", "Adults", "Elderly", "Elderly"]


def test_closed_flag(spark):
    df = one_col(spark, ["AA", "IC", "UNK", "ZZ", None, "ic", "IC "])
    assert values_of(df, is_closed("v")) == [1, 0, 0, 1, 0, 1, 1]
    assert values_of(df, is_closed("v", null_is_closed=True)) == [1, 0, 0, 1, 1, 1, 1]


def test_keywords(spark):
    df = one_col(spark, ["Handgun", "WEAPON used", "has begun", "knife", None, "gun weapon"])
    assert values_of(df, contains_any("v", ["weapon", "gun"])) == [True, True, True, False,
                                                                  False, True]
    assert values_of(df, matched_keywords("v", ["weapon", "gun"])) == [
        ["gun"], ["weapon"], ["gun"], [], [], ["weapon", "gun"]]


def test_strip_text(spark):
    df = one_col(spark, ["  Aldergrove \t", "Bay", None])
    assert values_of(df, strip_text("v")) == ["Aldergrove", "Bay", None]


def test_haversine(spark):
    df = spark.createDataFrame([(34.0, -118.0, 35.0, -118.0), (0.0, 0.0, 0.0, 180.0),
                                (None, -118.0, 35.0, -118.0)],
                               "a double, b double, c double, d double")
    got = values_of(df, haversine_km("a", "b", "c", "d"))
    assert got[0] == pytest.approx(111.1949, abs=1e-4)
    assert got[1] == pytest.approx(20015.0868, abs=1e-4)
    assert got[2] is None


def test_valid_point(spark):
    df = spark.createDataFrame([(34.0, -118.0), (0.0, 0.0), (None, -118.0), (10.0, -118.0)],
                               "a double, b double")
    assert values_of(df, valid_point("a", "b")) == [True, False, False, False]


def test_expressions_stay_in_the_jvm(spark):
    df = one_col(spark, ["01/08/2020 12:00:00 AM"]).select(
        parse_report_timestamp("v"), tokenize("v"), parse_currency("v"), age_group(F.lit(3)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dates_outside_the_pattern_are_null(spark):
    from incident_analytics.functions import parse_report_timestamp
    from incident_analytics.plans.closure import top_closure_areas_sql
    from incident_analytics.schemas import CRIME_SCHEMA
    texts = ["03/06/2014 12:30:59 AM", "03/06/2014 12:30:60 AM", "03/06/2014 12:60:00 AM",
             "03/06/2014 12:30:00 AM\n", " 03/06/2014 12:30:00 AM"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [str(r[0]) for r in df.select(parse_report_timestamp("t")).collect()]
    assert found == ["2014-03-06 00:30:59", "None", "None", "None", "None"]
    empty = {name: None for name in CRIME_SCHEMA.fieldNames()}
    rows = [empty | {"dr_no": i, "area_name": t, "date_rptd": t} for i, t in enumerate(texts)]
    crimes = spark.createDataFrame(rows, CRIME_SCHEMA)
    years = {r["year"]: r["area_name"] for r in top_closure_areas_sql(spark, crimes, crimes).collect()}
    assert set(years) == {2014, None} and years[2014] == texts[0]
