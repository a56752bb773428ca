"""Run one job from the command line.

    spark-submit shopflow/__main__.py revenue_per_day /data/shop --show 30
    python -m shopflow live_revenue_hourly /data/shop --param start=2026-02-22 \\
        --param stop=2026-03-01 --out /reports/live_revenue_hourly

``--out`` writes the result as Parquet into a new folder; otherwise the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shopflow.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="shopflow", description="Run one shopflow job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("tables_dir", help="folder with shop_events, event_log and series_points")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a keyword parameter of the job, e.g. start=2026-02-22")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
