r"""Run the continuous jobs until they are stopped or one of them fails.

    spark-submit shopflow/streaming/run.py speed --format kafka --option subscribe=events \
        --option kafka.bootstrap.servers=broker:9092 --starting latest \
        --out /data/points --checkpoint /data/checkpoints/speed --preview
    python -m shopflow.streaming.run ingest --log /data/log --out /data/lake \
        --checkpoint /data/checkpoints/ingest

``ingest`` appends every message to the raw lake; ``speed`` keeps the live sales
points current and can show the parsed messages beside them. A restart with the same
checkpoint goes on where the last run stopped. ``--once`` ends at the log's present end.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.session import use_utc
from shopflow.sources.log import read_log, stream_log
from shopflow.streaming.ingest import start_ingest
from shopflow.streaming.live import start_fanout, stop_all
from shopflow.streaming.progress import from_first_start

#: Seconds between two looks at the queries.
POLL = 1.0


def run_until_stopped(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; if one fails, stop the others and raise its error."""
    try:
        while running := [q for q in queries if q.isActive]:
            running[0].awaitTermination(POLL)
            _raise_failure(queries)
        _raise_failure(queries)
    finally:
        stop_all(queries)


def _raise_failure(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if (error := query.exception()) is not None:
            raise error


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow.streaming.run", description="Run a continuous job.")
    parser.add_argument("job", choices=["ingest", "speed"])
    parser.add_argument("--log", help="folder of the log, unless it is a Kafka topic")
    parser.add_argument("--format", choices=["parquet", "text", "kafka"], default="parquet")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the log's source")
    parser.add_argument("--starting", choices=["earliest", "latest"], default="earliest", help="where a first run starts")
    parser.add_argument("--out", required=True, help="the raw lake or the point store")
    parser.add_argument("--checkpoint", required=True, help="folder for the job's progress, on shared storage")
    parser.add_argument("--preview", action="store_true", help="also show the messages (speed only)")
    parser.add_argument("--once", action="store_true", help="stop at the present end of the log")
    args = parser.parse_args(argv)

    spark = use_utc(SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate())
    options = dict(option.split("=", 1) for option in args.option)
    if args.format == "parquet" and args.starting == "latest":
        log = from_first_start(stream_log(spark, args.log, **options), read_log(spark, args.log), args.checkpoint)
    else:
        log = stream_log(spark, args.log, args.format, starting=args.starting, **options)
    trigger = {"availableNow": True} if args.once else None
    if args.job == "ingest":
        queries = [start_ingest(log, args.out, args.checkpoint, trigger)]
    else:
        queries = start_fanout(log, args.out, args.checkpoint, preview=args.preview, trigger=trigger)
    run_until_stopped(queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
