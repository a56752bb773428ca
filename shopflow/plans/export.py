"""Export points as line-protocol text for loading into a time-series store.

Executors format and write the lines; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.functions.lineproto import line_text, with_value_text


def line_protocol(points: DataFrame, precision: str = "ns") -> DataFrame:
    """One ``line`` per point, time in whole seconds (``s``) or nanoseconds (``ns``)."""
    return with_value_text(points).select(line_text(precision).alias("line"))


def write_line_protocol(points: DataFrame, path: str, precision: str = "ns") -> None:
    """Write the lines as gzip text files (one line per point) into a new folder ``path``."""
    line_protocol(points, precision).write.option("compression", "gzip").text(path)
