"""The lake written by the ingest is read like the source table, and time cuts prune its days."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout

from shopflow.operators import events as ev
from shopflow.operators import unified as un
from shopflow.sources.lake import scan_raw_lake
from shopflow.sources.log import parse_log, stream_log
from shopflow.streaming.ingest import ingest_available
from tests.fixtures import CLEAN, DIRTY, log_frame


def test_timed_events_from_the_lake_equal_those_from_the_log(spark):
    work = tempfile.mkdtemp(prefix="shopflow-lake-")
    log_frame(spark, CLEAN + DIRTY).coalesce(1).write.parquet(f"{work}/log")
    ingest_available(stream_log(spark, f"{work}/log"), f"{work}/lake", f"{work}/cp")
    lake = scan_raw_lake(spark, f"{work}/lake")
    from_lake = ev.timed_events(lake)
    from_log = ev.timed_events(parse_log(log_frame(spark, CLEAN + DIRTY)))
    assert from_lake.columns == from_log.columns
    assert from_lake.exceptAll(from_log).count() == 0 and from_log.exceptAll(from_lake).count() == 0

    merged = un.unified_events_hourly(ev.timed_events(lake), from_log, "2026-02-26 00:00:00")
    out = io.StringIO()
    with redirect_stdout(out):
        merged.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in out.getvalue()
    assert sum(r.events for r in merged.collect()) == from_log.count()


def test_incremental_intermediates_read_only_the_days_to_recompute(spark):
    from shopflow.plans.refresh import events_to_recompute, intermediates

    work = tempfile.mkdtemp(prefix="shopflow-lake-")
    log_frame(spark, CLEAN + DIRTY).coalesce(1).write.parquet(f"{work}/log")
    ingest_available(stream_log(spark, f"{work}/log"), f"{work}/lake", f"{work}/cp")
    holders = spark.createDataFrame([("2026-02-25", 1, "old"), ("2026-02-26", 1, "new")], "day string, events int, run string")
    holders.write.parquet(f"{work}/days")
    timed = ev.timed_events(scan_raw_lake(spark, f"{work}/lake"))
    parts = intermediates(events_to_recompute(timed, spark.read.parquet(f"{work}/days"), "new"))
    for name, part in parts.items():
        out = io.StringIO()
        with redirect_stdout(out):
            part.explain("formatted")
        assert "dynamicpruning" in out.getvalue(), name
    assert {r.day for r in parts["_rollup"].select("day").distinct().collect()} == {"2026-02-26"}


def test_compaction_keeps_rows_and_later_files(spark):
    from shopflow.sources.compaction import compact_lake, scan_compacted_lake

    work = tempfile.mkdtemp(prefix="shopflow-lake-")
    lake, out = f"{work}/lake", f"{work}/compacted"

    def ingest(messages):
        log_frame(spark, messages).repartition(3).write.mode("append").parquet(f"{work}/log")
        ingest_available(stream_log(spark, f"{work}/log", max_files_per_trigger=1), lake, f"{work}/cp")

    def check():
        a, b = scan_raw_lake(spark, lake), scan_compacted_lake(spark, lake, out)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        return len(b.inputFiles())

    ingest(CLEAN + DIRTY)
    loose = check()
    [first] = compact_lake(spark, lake, out, days=["2026-02-25"]).collect()
    assert first.day == "2026-02-25" and first.files_before > first.files_after == 1
    assert check() == loose - first.files_before + 1
    assert {r.day for r in compact_lake(spark, lake, out).collect()} == {"2026-02-26", None}
    assert check() == 3                                        # one file for each day and one without a day
    assert compact_lake(spark, lake, out).count() == 0
    ingest(CLEAN[:1])
    assert check() == 4
    assert [tuple(r) for r in compact_lake(spark, lake, out).collect()] == [("2026-02-25", 2, 1)]
    assert check() == 3
