"""Session settings: a checkpoint folder already in place is never replaced."""

from incident_analytics.config import build_session, checkpoint_root, fresh_location


def test_checkpoint_folder_is_only_a_fallback(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    assert before is not None
    again = build_session(checkpoint_dir=str(tmp_path / "elsewhere"))
    assert again.sparkContext.getCheckpointDir() == before
    assert "elsewhere" not in checkpoint_root(again)


def test_fresh_locations_are_new_folders_under_the_root(spark):
    a, b = fresh_location(spark, "ingest"), fresh_location(spark, "ingest")
    assert a != b
    assert a.startswith(checkpoint_root(spark) + "/ingest/")
