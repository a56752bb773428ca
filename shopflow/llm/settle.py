"""Cutting the lineage of a plan in storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.session import checkpoint_root


def settle(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's checkpoint folder.

    Later steps read the stored copy, also after executors were lost.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()
