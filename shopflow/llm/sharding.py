"""Dividing documents into shards of equal bytes by a k-d tree over their metadata.

The tree splits the documents at the weighted median of the dimension that they
spread widest along, again and again, until each leaf is one shard's share of the
bytes. Medians are found as radix selection finds them: a histogram of the bytes by
the leading digit of the sort key, then by the next digit within the digit where the
middle lies. So each step sums up all documents and returns a bounded table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.settle import settle

#: Values of one digit of a sort key, and how far a cut may be off, as a part of a shard.
DIGIT, TOLERANCE = 1 << 12, 0.002
#: Digits that a hash gives. Deeper than the first hash, a cut goes through copies of one text,
#: which is worth it only for ten times the tolerance.
HASH_DIGITS = 3
#: Parts of a shard that are numbered side by side.
SLOT_PARTS = 1024


def shard_by_bytes(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``documents`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one (null texts: one), and the shards' sums
    of it are near equal; ``slot`` numbers a shard's rows from 0 without gaps. The
    dimensions are a text's length and its share of non-ASCII letters, so a shard holds
    texts of a kind, and copies of a text stay together unless they weigh so much that
    a cut must go through them. Null ids are kept; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(text) + 1).cast("long")
    wide = (size - 1 - F.coalesce(F.length(F.col("text")), F.lit(0))) / size
    rows = settle(
        documents.select(
            "doc_id",
            size.alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.least(F.lit(DIGIT - 1), (F.log2(size) * 128).cast("int")).alias("length_digit"),
            (wide * (DIGIT - 1)).cast("int").alias("script_digit"),
            F.xxhash64(text).alias("text_hash"),
            F.xxhash64("doc_id", text).alias("row_hash"),
        )
    )
    return _with_slots(kd_shards(rows, shards, ["length_digit", "script_digit"], ["text_hash", "row_hash"]))


def kd_shards(rows: DataFrame, shards: int, dimensions: Sequence[str], ties: Sequence[str]) -> DataFrame:
    """``rows`` with a ``shard`` from 0 to ``shards`` - 1 whose sums of ``size`` are near equal.

    ``dimensions`` are integer columns from 0 to ``DIGIT`` - 1. ``ties`` are hashes that
    order rows alike in a dimension; a later one is used only where the rows that agree
    in the earlier ones weigh too much to stay together.
    """
    spans = rows.agg(F.sum("size").alias("size"), *_spans(dimensions)).first()
    widths = {d: max(1, (spans[f"{d}_max"] or 0) - (spans[f"{d}_min"] or 0)) for d in dimensions}
    tolerance = (spans["size"] or 0) * TOLERANCE / shards
    digits = [F.shiftrightunsigned(tie, 64 - 12 * (i + 1)).bitwiseAND(DIGIT - 1) for tie in ties for i in range(HASH_DIGITS)]

    root = (0, shards)  # a node is its first shard and how many it holds
    tree: dict[tuple[int, int], Column] = {}
    level = [root] if shards > 1 else []
    while level:
        placed = rows.withColumn("node", _place(tree, root))
        found = placed.groupBy("node").agg(F.sum("size").alias("size"), *_spans(dimensions)).collect()
        about = {r["node"]: r for r in found}
        cuts = []
        for first, held in level:
            if first in about:
                spread = {d: (about[first][f"{d}_max"] - about[first][f"{d}_min"]) / widths[d] for d in dimensions}
                keys = [F.col(max(dimensions, key=spread.get)), *digits]
                cuts.append(_Cut(first, keys, about[first]["size"] * (held // 2) / held))
        _find(placed, cuts, tolerance)
        tree |= {(first, held): F.lit(True) for first, held in level}
        tree |= {(cut.node, dict(level)[cut.node]): cut.before() for cut in cuts}
        level = [child for node in level for child in _children(node) if child[1] > 1]
    return rows.withColumn("shard", _place(tree, root))


def _spans(dimensions: Sequence[str]) -> list[Column]:
    return [f(d).alias(f"{d}_{name}") for d in dimensions for f, name in ((F.min, "min"), (F.max, "max"))]


def _children(node: tuple[int, int]) -> list[tuple[int, int]]:
    first, held = node
    return [(first, held // 2), (first + held // 2, held - held // 2)]


def _place(tree: dict[tuple[int, int], Column], node: tuple[int, int]) -> Column:
    """The first shard of the node where a row has come so far."""
    if node not in tree:
        return F.lit(node[0])
    left, right = (_place(tree, child) for child in _children(node))
    return F.when(tree[node], left).otherwise(right)


@dataclass
class _Cut:
    """Where a node's rows are split: before ``digits`` in the order of ``keys``."""

    node: int
    keys: list[Column]
    wanted: float
    digits: list[int] = field(default_factory=list)
    found: bool = False

    def inside(self) -> Column:
        """Rows that agree with the digits known so far."""
        return reduce(and_, (k == d for k, d in zip(self.keys, self.digits)), F.col("node") == self.node)

    def before(self) -> Column:
        condition = F.lit(False)
        for key, digit in reversed(list(zip(self.keys, self.digits))):
            condition = (key < digit) | ((key == digit) & condition)
        return condition

    def narrow(self, sizes: dict[int, int], tolerance: float) -> None:
        """Find the next digit from the bytes by its value."""
        digit, size = 0, 0
        for digit, size in sorted(sizes.items()):
            if size > self.wanted:
                break
            self.wanted -= size
        else:
            digit += 1
            size = self.wanted
        last = len(self.digits) + 1 == len(self.keys)
        self.found = last or min(self.wanted, size - self.wanted) <= tolerance
        self.digits.append(digit + (self.found and 2 * self.wanted > size))


def _find(placed: DataFrame, cuts: list[_Cut], tolerance: float) -> None:
    """Weighted medians of several nodes at once, a digit for each in every pass."""
    while open_cuts := [cut for cut in cuts if not cut.found]:
        digit = reduce(lambda rest, cut: F.when(cut.inside(), cut.keys[len(cut.digits)]).otherwise(rest), open_cuts, F.lit(None))
        sizes = placed.select("node", digit.cast("int").alias("digit"), "size").where("digit is not null")
        table = sizes.groupBy("node", "digit").agg(F.sum("size").alias("size")).collect()
        for cut in open_cuts:
            within = len(cut.digits) > HASH_DIGITS
            cut.narrow({r["digit"]: r["size"] for r in table if r["node"] == cut.node}, tolerance * (10 if within else 1))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows: parts of it side by side, each from where the ones before end."""
    rows = settle(rows.withColumn("part", F.pmod("row_hash", F.lit(SLOT_PARTS)).cast("int")))
    counts = {(r["shard"], r["part"]): r["count"] for r in rows.groupBy("shard", "part").count().collect()}
    starts: list[int] = []
    for shard in range(max((s for s, _ in counts), default=-1) + 1):
        starts += accumulate((counts.get((shard, part), 0) for part in range(SLOT_PARTS - 1)), initial=0)
    start = F.get(F.from_json(F.lit(str(starts)), "array<long>"), F.col("shard") * SLOT_PARTS + F.col("part"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_hash"))
    return rows.select("doc_id", "size", "text_crc32", "shard", (start + within - 1).alias("slot"))
