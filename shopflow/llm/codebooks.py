"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

The codebooks are refined in rounds: every part goes to its nearest entry, then each
entry moves to the mean of its parts. Each task keeps the parts of its vectors in cover
trees, one per position, that are built once. A node's point has all others below it
within the node's radius, so where the nearest entry leads by more than twice the radius,
it is nearest for the whole subtree, whose sum is a difference of two cumulative sums.
Only where entries are closer do the node's children decide, and at last its points.
All distances that decide between entries are whole numbers, so results are exact and
don't depend on how vectors are dealt out to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.settle import settle
from shopflow.llm.vectors import matrix

#: Vectors in one tree, and points in a node that isn't divided further.
CHUNK, LEAF = 4096, 8
#: Larger components count as this, so that squared distances stay exact.
LARGEST = 1 << 26


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[np.ndarray, DataFrame]:
    """``(codebooks, codes)`` for ``vectors`` with ``vec_id`` and whole numbers in ``vector``.

    ``codebooks`` has the shape ``(parts, entries, components of a part)``. ``codes`` has the
    other columns of ``vectors``, ``code`` (one byte per part) and ``error``, the squared
    distance to the entries. Vectors must have one length, which ``parts`` divides. The first
    entries are the parts of the smallest ids; fewer vectors make fewer entries. Equal
    distances go to the lower entry, and entries without parts stay. Every row counts,
    repeated ones too; those without an id come last. Components beyond ``LARGEST`` count
    as that. Without vectors, the codebooks and codes are empty.
    """
    within = F.transform("vector", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x)).cast("int"))
    whole = vectors.withColumn("vector", within)
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    kept = [field for field in vectors.schema if field.name != "vector"]
    codes = T.StructType([*kept, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not first:
        return np.zeros((parts, 0, 0), "int64"), vectors.sparkSession.createDataFrame([], codes)
    books = np.array([row["vector"] for row in first], "int64").reshape(len(first), parts, -1).swapaxes(0, 1)

    rows = T.StructField("rows", T.ArrayType(T.StructType(kept)))
    trees = settle(whole.mapInArrow(_plant(parts), T.StructType([rows, *(T.StructField(name, T.BinaryType()) for name in TREE)])))
    for _ in range(rounds):
        books = _moved(books, trees)
    return books, trees.mapInArrow(_encode(books), codes)


#: A chunk's trees, those of all parts after one another: the points in tree order, where each
#: came from, the nodes' number in each tree, their radii, and for each node its first point,
#: the end of its points, its first child and the end of its children.
TREE = {"points": "int32", "order": "int32", "sizes": "int32", "radii": "float64", "nodes": "int32"}


def _plant(parts: int):
    """Turn vectors into chunks with a tree for each part."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                chunk = batch.slice(at, CHUNK)
                points = matrix(chunk.column("vector")).reshape(len(chunk), parts, -1)
                grown = [_grow(points[:, part]) for part in range(parts)]
                order, radii, nodes = zip(*grown)
                columns = {
                    "points": np.stack([points[o, part] for part, o in enumerate(order)]), "order": np.stack(order),
                    "sizes": [len(r) for r in radii], "radii": np.concatenate(radii), "nodes": np.concatenate(nodes),
                }
                names = [name for name in chunk.schema.names if name != "vector"]
                rows = pa.StructArray.from_arrays([chunk.column(name) for name in names], names)
                stored = [pa.array([np.asarray(columns[name], kind).tobytes()], pa.binary()) for name, kind in TREE.items()]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(chunk)], rows), *stored], ["rows", *TREE])

    return plant


def _grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A cover tree of ``points``: their order, and the radii and places of its nodes.

    A node's points are divided among centres more than half its radius apart: the first
    point that no centre covers yet becomes the next one. All nodes of a level are
    divided together.
    """
    points = points.astype("float64")
    order = np.arange(len(points))
    begin, end = np.array([0]), np.array([len(points)])
    radius = np.array([_length(points - points[0]).max()])
    levels, below = [], 1
    while len(begin):
        divided = np.flatnonzero((end - begin > LEAF) & (radius > 0))
        node = np.repeat(divided, (end - begin)[divided])
        place = np.concatenate([np.arange(b, e) for b, e in zip(begin[divided], end[divided])] or [np.zeros(0, int)])
        child, away = np.zeros(len(place), int), np.zeros(len(place))
        left, number = np.arange(len(place)), 0
        while len(left):
            starts = np.diff(node[left], prepend=-1) != 0
            centre = left[starts][np.cumsum(starts) - 1]
            distance = _length(points[order[place[left]]] - points[order[place[centre]]])
            near = distance <= radius[node[left]] / 2
            child[left[near]], away[left[near]] = number, distance[near]
            left, number = left[~near], number + 1
        sorting = np.lexsort((child, node))
        order[place] = order[place[sorting]]
        node, child, away = node[sorting], child[sorting], away[sorting]
        starts = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0))
        children = np.bincount(node[starts], minlength=len(begin))
        after = below + np.cumsum(children)
        levels.append((radius, np.stack([begin, end, after - children, after], 1)))
        below += len(starts)
        begin, end = place[starts], place[np.append(starts[1:], len(place)) - 1] + 1 if len(starts) else starts
        radius = np.maximum.reduceat(away, starts) if len(starts) else np.zeros(0)
    return order, np.concatenate([r for r, _ in levels]), np.concatenate([n for _, n in levels])


def _length(differences: np.ndarray) -> np.ndarray:
    return np.sqrt((differences * differences).sum(axis=1))


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of points to entries."""
    return ((points[:, None, :].astype("int64") - book[None]) ** 2).sum(axis=2)


def _nearest(points: np.ndarray, radii: np.ndarray, nodes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges ``(begin, end, entry)`` of tree-ordered points with their nearest entry; every point is in one."""
    # An entry equal to a lower one is never nearest, but would make every node look undecided.
    different = np.sort(np.unique(book, axis=0, return_index=True)[1])
    found, open_nodes = [], np.array([0])
    while len(open_nodes):
        begin, end, child, last_child = nodes[open_nodes].T
        squares = _squares(points[begin], book[different])
        best = squares.argmin(axis=1)
        lengths = np.sort(np.sqrt(squares.astype("float64")), axis=1)
        lead = lengths[:, 1] - lengths[:, 0] if len(different) > 1 else np.full(len(begin), np.inf)
        # A little more than needed, since roots are rounded.
        sure = (radii[open_nodes] == 0) | (lead > 2.000001 * radii[open_nodes] + 1e-6 * lengths[:, 0] + 1e-6)
        found.append((begin[sure], end[sure], best[sure]))
        leaf = ~sure & (child == last_child)
        single = _ranges(begin[leaf], end[leaf])
        found.append((single, single + 1, _squares(points[single], book[different]).argmin(axis=1)))
        inner = ~sure & ~leaf
        open_nodes = _ranges(child[inner], last_child[inner])
    begin, end, best = (np.concatenate(values) for values in zip(*found))
    return begin, end, different[best]


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of several ranges."""
    sizes = end - begin
    return np.repeat(end - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _each_tree(row: dict, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Points, order, radii and nodes of each part's tree in a stored chunk."""
    points, order, sizes, radii, nodes = (np.frombuffer(row[name], kind) for name, kind in TREE.items())
    order = order.reshape(parts, -1)
    ends = np.cumsum(sizes)
    for part, own in enumerate(points.reshape(*order.shape, -1)):
        tree = slice(ends[part] - sizes[part], ends[part])
        yield own, order[part], radii[tree], nodes.reshape(-1, 4)[tree]


def _moved(books: np.ndarray, trees: DataFrame) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), "int64")
        for batch in batches:
            for row in batch.to_pylist():
                for part, (points, _, radii, nodes) in enumerate(_each_tree(row, parts)):
                    begin, end, entry = _nearest(points, radii, nodes, books[part])
                    counted = np.column_stack([points, np.ones(len(points), "int64")])
                    sums = np.concatenate([np.zeros((1, width + 1), "int64"), np.cumsum(counted, axis=0, dtype="int64")])
                    np.add.at(totals[part], entry, sums[end] - sums[begin])
        places = np.arange(totals.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.reshape(-1))], ["place", "total"])

    sums = trees.drop("rows").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), "int64")
    for row in sums.collect():     # one row per component of an entry
        totals[row["place"]] = row["total"]
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)


def _encode(books: np.ndarray):
    """Turn chunks back into rows, with the nearest entry of each part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in TREE}
                rows = batch.column("rows").slice(i, 1).flatten()
                codes, errors = np.zeros((len(rows), len(books)), "uint8"), np.zeros(len(rows), "int64")
                for part, (points, order, radii, nodes) in enumerate(_each_tree(row, len(books))):
                    begin, end, entry = _nearest(points, radii, nodes, books[part])
                    nearest = np.zeros(len(rows), int)
                    nearest[_ranges(begin, end)] = np.repeat(entry, end - begin)
                    codes[order, part] = nearest
                    errors[order] += ((points - books[part][nearest]) ** 2).sum(axis=1)
                code = pa.array([c.tobytes() for c in codes], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.flatten(), code, pa.array(errors)], [*rows.type.names, "code", "error"])

    return encode
