"""Ingest from original CSV and text files (made up for the test), and reruns."""

import os

import pytest
from pyspark.sql import types as T

from incident_analytics.plans import ingest
from incident_analytics.schemas import (
    CENSUS, CENSUS_SCHEMA, CRIMES_NEW, CRIMES_OLD, INCOME, MO_CODES, STATIONS,
)
from incident_analytics.sources.files import read_csv

CRIME_HEADER = ("DR_NO,Date Rptd,DATE OCC,TIME OCC,AREA ,AREA NAME,Rpt Dist No,Crm Cd,Crm Cd Desc,"
                "Mocodes,Vict Age,Vict Sex,Vict Descent,Premis Cd,Premis Desc,Weapon Used Cd,"
                "Weapon Desc,Status,Status Desc,LOCATION,Cross Street,LAT,LON")


def write(path, text):
    with open(path, "w") as fh:
        fh.write(text)
    return path


def make_sources(folder):
    # Invented rows in the layout of the original exports.
    row = ('1001,03/06/2014 12:00:00 AM,03/05/2014 12:00:00 AM,2130,1,Aldergrove,101,230,'
           '"AGGRAVATED ASSAULT - ARMED","0344 1822",30,M,H,101,STREET,,,AA,"Adult Arrest",'
           '"100  MAIN  ST",,34.1,-118.3')
    older = write(os.path.join(folder, "old.csv"), CRIME_HEADER + "\n" + row + "\n" + row + "\n")
    newer_header = CRIME_HEADER.replace("AREA ,", "AREA,")
    newer = write(os.path.join(folder, "new.csv"),
                  newer_header + "\n" + row.replace("1001", "2002") + "\n")
    stations = write(os.path.join(folder, "stations.csv"),
                     "X,Y,FID,DIVISION,LOCATION,PREC\n-118.3,34.0,1,ALDERGROVE,1 MAIN ST,1\n")
    codes = write(os.path.join(folder, "codes.txt"),
                  "0344 Removes vict property\n0100 Suspect had a gun\n0199\n\n")
    census = write(os.path.join(folder, "census.csv"),
                   "Zip Code,Total Population,Median Age,Total Males,Total Females,"
                   "Total Households,Average Household Size\n90001,100,30.5,50,50,40,2.5\n")
    income = write(os.path.join(folder, "income.csv"),
                   'Zip Code,Community,Estimated Median Income\n90001,"Town, ""North""","$36,000"\n')
    return {CRIMES_OLD: older, CRIMES_NEW: newer, STATIONS: stations, MO_CODES: codes,
            CENSUS: census, INCOME: income}


def test_csv_keeps_codes_and_quotes(spark, tmp_path):
    path = write(str(tmp_path / "q.csv"), 'code,text\n0344,"a ""b"", c"\n')
    schema = T.StructType([T.StructField("code", T.StringType()),
                           T.StructField("text", T.StringType())])
    df = read_csv(spark, path, schema)
    assert [tuple(r) for r in df.collect()] == [("0344", 'a "b", c')]


def test_csv_binds_by_header_name(spark, tmp_path):
    path = write(str(tmp_path / "c.csv"), "Average Household Size,Zip Code\n2.5,90001\nx,90002\n")
    df = read_csv(spark, path, T.StructType([CENSUS_SCHEMA["zip_code"], CENSUS_SCHEMA["average_household_size"]]))
    got = sorted((r["zip_code"], r["average_household_size"]) for r in df.collect())
    assert got == [(90001, 2.5), (90002, None)]


def test_ingest_files_round_trip_and_rerun(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    paths = make_sources(str(src))
    out = str(tmp_path / "out")
    first = {r["dataset"]: r["rows_written"] for r in ingest.ingest_files(spark, paths, out).collect()}
    assert first == {"incidents": 3, "police_stations": 1, "mo_codes": 4, "census": 1, "income": 1}
    again = {r["dataset"]: r["rows_written"] for r in ingest.ingest_files(spark, paths, out).collect()}
    assert again == first
    incidents = spark.read.parquet(os.path.join(out, "incidents"))
    assert "area_id" in incidents.columns and "source_file" in incidents.columns
    row = incidents.where("dr_no = 2002").collect()[0]
    assert row["mo_codes"] == "0344 1822" and row["area_id"] == 1
    codes = sorted(tuple(r) for r in spark.read.parquet(os.path.join(out, "mo_codes")).collect())
    assert codes == [("", None), ("0100", "Suspect had a gun"), ("0199", None),
                     ("0344", "Removes vict property")]
    income = spark.read.parquet(os.path.join(out, "income")).collect()[0]
    assert income["income_raw"] == "$36,000" and income["community"] == 'Town, "North"'


def test_analyses_run_on_ingested_tables(spark, data_dir, tmp_path):
    from incident_analytics.plans import assaults, income, weapons
    from incident_analytics.sources.tables import (
        census_table, code_lines, crime_reports, income_table, ingested_tables, stations_table,
    )
    from tests.oracle import normalized
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path / "ingested")
    ingest.ingest_all(spark, ingest.source_tables(spark, root), out)
    t = ingested_tables(spark, out)
    assert normalized(t["crimes"].collect()) == normalized(
        crime_reports(spark, root, with_source=True).collect())
    assert normalized(t[MO_CODES].collect()) == normalized(code_lines(spark, root).collect())
    assert normalized(weapons.weapon_station_distance(t["crimes"], t[STATIONS], t[MO_CODES])
                      .collect()) == normalized(weapons.run_weapon_station_distance(spark, root)
                                                .collect())
    assert normalized(assaults.assault_age_groups(t["crimes"]).collect()) == normalized(
        assaults.run_assault_age_groups(spark, root).collect())
    assert normalized(income.income_per_person(t[CENSUS], t[INCOME]).collect()) == normalized(
        income.income_per_person(census_table(spark, root), income_table(spark, root)).collect())
    assert stations_table(spark, root).count() == t[STATIONS].count()


def test_export_from_ingested_equals_export_from_sources(spark, data_dir, tmp_path):
    from incident_analytics.plans import export
    from incident_analytics.sources.tables import ingested_tables
    root = os.path.join(data_dir, "sf0.001")
    ingest.ingest_all(spark, ingest.source_tables(spark, root), str(tmp_path / "ingested"))
    a = export.export_analysis_results(spark, ingested_tables(spark, str(tmp_path / "ingested")),
                                       str(tmp_path / "results_a"))
    b = export.export_analysis_results(spark, export.source_analysis_tables(spark, root),
                                       str(tmp_path / "results_b"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert {r["analysis"] for r in a.collect()} == {
        "assault_age_groups", "top_closure_areas", "income_per_person", "weapon_station_distance"}


def test_csv_without_a_declared_column_is_refused(spark, tmp_path):
    from incident_analytics.schemas import INCOME_SCHEMA
    from incident_analytics.sources.files import read_csv
    (tmp_path / "income.csv").write_text("Zip Code,Community,Median Income\n90001,X,$1\n")
    with pytest.raises(ValueError, match="estimated_median_income"):
        read_csv(spark, str(tmp_path / "income.csv"), INCOME_SCHEMA)


def test_reruns_replace_earlier_output(spark, data_dir, tmp_path):
    from incident_analytics.plans import export, ingest
    root = os.path.join(data_dir, "sf0.001")
    for run in (ingest.run_ingest_all_datasets, ingest.run_ingest_mo_codes, export.run_analysis_results_export):
        out = str(tmp_path / run.__name__)
        first = run(spark, root, out).collect()
        files = sum(len(names) for _, _, names in os.walk(out))
        assert sorted(run(spark, root, out).collect(), key=str) == sorted(first, key=str)
        assert sum(len(names) for _, _, names in os.walk(out)) == files
