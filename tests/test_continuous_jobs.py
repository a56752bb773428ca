"""The continuous jobs start from the command line, end together and pass on the broker's options."""

from __future__ import annotations

import time
from types import SimpleNamespace

import pytest

from shopflow.sources.lake import scan_raw_lake
from shopflow.sources.log import stream_log
from shopflow.sources.points import scan_points
from shopflow.streaming import live, run
from tests.fixtures import CLEAN, log_frame


@pytest.fixture
def log(spark, tmp_path):
    log_frame(spark, CLEAN).coalesce(1).write.parquet(str(tmp_path / "log"))
    return str(tmp_path / "log")


def test_both_jobs_run_to_the_end_of_the_log_and_resume(spark, log, tmp_path):
    for _ in range(2):
        for job in ("ingest", "speed"):
            run.main([job, "--log", log, "--out", str(tmp_path / job), "--checkpoint", str(tmp_path / f"{job}-progress"), "--once"])
    assert scan_raw_lake(spark, str(tmp_path / "ingest")).count() == len(CLEAN)
    assert scan_points(spark, str(tmp_path / "speed")).count() == 2 * len(CLEAN)


def test_a_failing_query_stops_the_other(spark, log, tmp_path, monkeypatch):
    def fail(*args):
        time.sleep(1)
        raise OSError("store unavailable")  # a simulated failure

    monkeypatch.setattr(live, "write_points", fail)
    queries = live.start_fanout(stream_log(spark, log), str(tmp_path / "points"), str(tmp_path / "progress"), preview=True)
    with pytest.raises(Exception, match="store unavailable"):
        run.run_until_stopped(queries)
    assert len(queries) == 2 and not any(q.isActive for q in queries)


def test_broker_options_reach_the_source():
    seen = {}

    class Reader:
        def format(self, name):
            seen["format"] = name
            return self

        def option(self, name, value):
            seen[name] = value
            return self

        def load(self):
            return seen

    found = stream_log(SimpleNamespace(readStream=Reader()), fmt="kafka", starting="latest", subscribe="events")
    assert found == {"format": "kafka", "startingOffsets": "latest", "failOnDataLoss": "false", "subscribe": "events"}


def test_folders_cannot_start_at_their_end(spark, log):
    with pytest.raises(ValueError, match="latest"):
        stream_log(spark, log, starting="latest")
