"""Connected components: inside one task with numpy, and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.settle import settle

#: Parts into which the links of one node are dealt when they meet its minimum.
SALTS = 16


def fold(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of positions ``a[i]`` and ``b[i]`` for every i.

    ``roots`` names the lowest position of each position's set, before and after.
    """
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := roots[roots], roots):
            roots[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links`` (two long columns) name.

    ``component`` is the smallest node that can be reached. Each round hangs
    larger neighbours under the smallest one in sight, first from the side of
    the larger ends and then from the smaller, which shortens paths by halves.
    Only nodes and links move; a node's links are dealt to several tasks, so a
    hub with very many of them holds up none.
    """
    a, b = links.columns
    edges = _distinct(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")))
    before = None
    while True:
        edges = settle(edges)
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        before = mark
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            edges.select("lo", "hi")
        )
        larger = _with_lowest(both, both.where("other > node")).select(
            F.col("other").alias("hi"), F.least("node", "lowest").alias("lo")
        )
        down = _distinct(larger).select(F.col("hi").alias("node"), F.col("lo").alias("other"))
        edges = _distinct(
            _with_lowest(down, down).select(
                F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(F.col("other")).alias("hi"),
                F.col("lowest").alias("lo"),
            )
        )


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("hi <> lo").distinct()


def _with_lowest(all_links: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` links with the lowest neighbour that ``all_links`` know of their node."""
    lowest = all_links.groupBy("node").agg(F.min("other").alias("lowest"))
    dealt = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return wanted.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int")).join(dealt, ["node", "salt"])
