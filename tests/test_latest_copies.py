"""The latest day folder's copy of each file name, by a hand-computed case."""

from __future__ import annotations

from watchlog.plans.table_jobs import scan_latest_file_wins_job


def test_only_the_latest_copy_is_read(spark, tmp_path):
    # Made-up deliveries: a redelivered file, one under a leftover folder, one of another slot, one in an impossible date's folder.
    rows = [
        ("temp_20240301_00001", "events_a.csv", 1),
        ("temp_20240301_00001", "events_a.csv", 2),
        ("temp_20240303_00001", "events_a.csv", 1),
        ("temp_20240301_00001", "events_b.csv", 1),
        ("temp_20240309_00002", "events_b.csv", 1),
        ("temp_00001", "events_b.csv", 1),
        ("temp_20240231_00001", "events_b.csv", 1),
    ]
    spark.createDataFrame(rows, "folder string, file_name string, line_no long").write.parquet(str(tmp_path / "playback_events.parquet"))
    found = sorted((r.folder, r.file_name, r.line_no) for r in scan_latest_file_wins_job(spark, str(tmp_path)).collect())
    assert found == [("temp_20240301_00001", "events_b.csv", 1), ("temp_20240303_00001", "events_a.csv", 1)]
