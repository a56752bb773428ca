"""Session settings and shared storage locations.

Event times carry no offset and are read as UTC, so every job pins the session
time zone before it builds a plan. Jobs that write intermediate tables or
streaming checkpoints put them under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Read and label times in UTC (times without an offset are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor and the
    driver can reach. Only a local-mode session without the setting gets a
    fresh folder of its own, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a shared folder")
        path = tempfile.mkdtemp(prefix="shopflow-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_id() -> str:
    """A unique id that sorts by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}/{run_id()}"
