"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from kestrel.session import run_dir, table_path, work_dir


def test_work_dir_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = work_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert work_dir(spark) == folder
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(f"{folder}/kestrel/job/") and first != second


def test_table_path():
    assert table_path("/data/tables/", "cdn_log") == "/data/tables/cdn_log.parquet"
