"""The command-line runner."""

import os

from incident_analytics.cli import analyses, main
from incident_analytics.schemas import MO_CODES
from tests.test_ingest import make_sources


def test_list_names_every_analysis(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == list(analyses())
    assert "weapon_station_distance" in printed and "top_closure_areas_sql" in printed


def test_run_writes_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "groups")
    main(["run", "assault_age_groups", os.path.join(data_dir, "sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert {r["age_group"] for r in rows} <= {"Children", "Youngsters", "Adults", "Elderly"}
    assert sum(r["incidents"] for r in rows) > 0


def test_from_original_files_to_results(spark, tmp_path):
    raw, out = tmp_path / "raw", str(tmp_path / "results")
    raw.mkdir()
    for name, path in make_sources(str(raw)).items():
        os.rename(path, raw / f"{name}.{'txt' if name == MO_CODES else 'csv'}")
    main(["from-files", str(raw), str(tmp_path / "tables"), "--out", out])
    rows = {(r["analysis"], r["name"]): r for r in spark.read.parquet(out).collect()}
    assert rows["assault_age_groups", "Adults"]["incidents"] == 3
    assert rows["income_per_person", "90001"]["value"] == 14400.0
