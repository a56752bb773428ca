"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the vectors along a random direction, again and again, down to
small leaves. Vectors near a cut go to both sides, and the trees cut differently, so
a near pair shares a leaf in at least one of them with high probability. Pairs are
compared within leaves, and those that are near enough are united. The links of the
groups found this way are then counted exactly, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components, fold
from shopflow.llm.settle import settle
from shopflow.llm.vectors import matrix, usable

#: Vectors in a leaf, and those that one task splits or compares at once.
LEAF, CELL = 256, 4096
#: Part of the vectors on each side of a cut that go to both sides.
SPILL = 0.05
#: Vectors that the upper cuts are fitted to, for all labels together.
SAMPLE = 65_536


def near_vectors(vectors: DataFrame, least: float = 0.93, trees: int = 8) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Two vectors of one label link
    if their cosine is at least ``least``; ``n_links`` counts the others that a vector
    links to, ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept``
    marks that vector. Vectors that are null, empty, zero or not finite, and those without
    a label or id, link with nothing. A repeated ``vec_id`` counts as one vector. More
    ``trees`` find more links; the upper cuts are fitted to a sample of ``SAMPLE`` vectors,
    and every vector is placed.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    ready = settle(
        whole.where(F.exists("embedding", lambda x: x != 0))
        .select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
        .dropDuplicates(["vec_id"])
        .withColumn("label", F.xxhash64("label", F.size("vector")))
    )
    kind = F.xxhash64("label", "vector")
    copies = settle(
        ready.groupBy(kind.alias("kind"))
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min_by(F.struct("label", "vector"), "vec_id").alias("v"))
        .select("kind", "first", "copies", "v.*")
    )
    groups = settle(connected_components(_leaf_links(copies, least, trees)))
    counted = copies.join(groups, F.col("first") == F.col("node"), "left").withColumn("component", F.coalesce("component", "first"))
    links = _count_links(counted.where("node is not null"), least)
    classes = counted.join(links, "first", "left").select(
        "kind", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    found = ready.select("vec_id", kind.alias("kind")).join(classes, "kind").select("vec_id", "links", "component")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"),
    )


def _units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors scaled to length one, first by their largest component so that no square overflows."""
    rows = matrix(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _leaf_links(copies: DataFrame, least: float, trees: int) -> DataFrame:
    """Links that connect the near vectors of each leaf."""
    upper = _upper_trees(copies, trees)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for label in np.unique(labels):
                rows = np.flatnonzero(labels == label)
                units = _units(batch.column("vector").take(pa.array(rows)))
                for tree, cuts in enumerate(upper.get(int(label), [None] * trees)):
                    for cell, members in _descend(cuts, units, np.arange(len(rows))):
                        part = batch.take(pa.array(rows[members]))
                        where = [np.full(len(members), value, "int64") for value in (tree, cell)]
                        columns = [part.column("first"), part.column("label"), part.column("vector"), *map(pa.array, where)]
                        yield pa.RecordBatch.from_arrays(columns, ["first", "label", "vector", "tree", "cell"])

    def compare(table: pa.Table) -> pa.Table:
        ids, units = table["first"].to_numpy(), _units(table["vector"])
        roots = np.arange(len(ids))
        random = np.random.default_rng([table["tree"][0].as_py(), table["cell"][0].as_py()])
        for _, leaf in _descend(_grow(units, LEAF, random), units, roots.copy()):
            for at in range(0, len(leaf), LEAF):
                a, b = np.nonzero(units[leaf[at : at + LEAF]] @ units[leaf].T >= least)
                fold(roots, leaf[at + a], leaf[b])
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": ids[tied], "b": ids[roots[tied]]})

    placed = copies.select("first", "label", "vector").mapInArrow(place, "first long, label long, vector array<double>, tree long, cell long")
    return placed.groupBy("label", "tree", "cell").applyInArrow(compare, "a long, b long")


def _upper_trees(copies: DataFrame, trees: int) -> dict[int, list]:
    """Cuts that leave about ``CELL`` vectors a cell, for each label with more than that."""
    sizes = {r["label"]: r["count"] for r in copies.groupBy("label").count().where(F.col("count") > CELL).collect()}
    upper = {}
    for label, size in sizes.items():
        share = max(1, SAMPLE * size // sum(sizes.values()))
        sample = copies.where(F.col("label") == label).orderBy(F.xxhash64("first")).limit(share).select("vector").toArrow()
        units = _units(sample["vector"])
        leaf = max(16, math.ceil(CELL * len(units) / size))
        upper[label] = [_grow(units, leaf, np.random.default_rng([tree, len(units)])) for tree in range(trees)]
    return upper


def _grow(units: np.ndarray, leaf: int, random: np.random.Generator) -> tuple | None:
    """A tree of cuts ``(direction, from, to, left, right)``; None where few vectors are left."""
    if len(units) <= leaf:
        return None
    direction = random.standard_normal(units.shape[1])
    along = units @ direction
    low, high = np.quantile(along, [0.5 - SPILL, 0.5 + SPILL])
    left, right = units[along <= high], units[along >= low]
    if max(len(left), len(right)) == len(units):
        return None
    return direction, low, high, _grow(left, leaf, random), _grow(right, leaf, random)


def _descend(cuts: tuple | None, units: np.ndarray, rows: np.ndarray, cell: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The cells of a tree that ``rows`` of ``units`` come to, with those rows."""
    if not len(rows):
        return
    if cuts is None:
        yield cell, rows
        return
    direction, low, high, left, right = cuts
    along = units[rows] @ direction
    yield from _descend(left, units, rows[along <= high], 2 * cell)
    yield from _descend(right, units, rows[along >= low], 2 * cell + 1)


def _count_links(grouped: DataFrame, least: float) -> DataFrame:
    """``(first, links)``: how many vectors each one links to within its component.

    Components are compared in pairs of blocks; small ones share a task.
    """
    sizes = settle(grouped.groupBy("component").agg(F.count("*").alias("size")))
    blocks = F.ceil(F.col("size") / CELL).cast("int")
    small = F.pmod(F.xxhash64("component"), F.lit(math.ceil(max(1, sizes.count()) / LEAF)))
    rows = (
        grouped.select("first", "copies", "vector", "component")
        .join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("first"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            "first", "copies", "vector", "component", "block",
            F.when(F.col("size") > LEAF, F.col("component")).otherwise(-1 - small).alias("task"),
            F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        )
    )

    def count(table: pa.Table) -> pa.Table:
        ids, copies, units = table["first"].to_numpy(), table["copies"].to_numpy(), _units(table["vector"])
        component, block = table["component"].to_numpy(), table["block"].to_numpy()
        links = np.zeros(len(ids), "int64")
        order = np.argsort(component, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            sides = [rows[block[rows] == b] for b in np.unique(block[rows])]
            apart = table["i"][0].as_py() != table["j"][0].as_py()
            for mine, others in zip(sides, sides[::-1] if apart else sides):
                if apart and len(sides) < 2:
                    continue
                for at in range(0, len(mine), 512):
                    part = mine[at : at + 512]
                    near = (units[part] @ units[others].T >= least) & (ids[part][:, None] != ids[others])
                    links[part] += near @ copies[others]
        return pa.table({"first": ids, "links": links})

    counted = rows.groupBy("task", "i", "j").applyInArrow(count, "first long, links long")
    return counted.groupBy("first").agg(F.sum("links").alias("links"))
