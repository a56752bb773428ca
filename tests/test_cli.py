"""The command line runs a job by name with keyword parameters."""

from __future__ import annotations

import tempfile

from shopflow.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"revenue_per_day", "dashboard_refresh", "stream_hourly", "sync_serving_layer"} <= names
    assert not any(n.startswith("_") for n in names)


def test_runs_and_writes(spark, sf0001):
    out = tempfile.mkdtemp(prefix="shopflow-cli-") + "/top_users"
    assert main(["top_users", sf0001, "--param", "n=5", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
    assert main(["funnel_counts", sf0001, "--show", "3"]) == 0
