"""The command-line entry lists and runs jobs."""

from __future__ import annotations

from kestrel.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_every_plan_job():
    jobs = available_jobs()
    assert "sales.annual_sales" in jobs and "weblog.cdn_top_ips" in jobs and "topics.topic_relay" in jobs
    assert all(name.count(".") == 1 for name in jobs)


def test_runs_a_job_into_a_new_folder(spark, scratch):
    assert main(["weblog.cdn_video_count", data_dir("sf0.001"), "--out", f"{scratch}/videos"]) == 0
    assert spark.read.parquet(f"{scratch}/videos").columns == ["videos"]
