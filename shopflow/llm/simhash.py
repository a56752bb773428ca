"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, so 8 bytes. Two fingerprints that differ in at most
``d`` bits differ in at most ``d`` bytes and thus share at least ``8 - d``
bytes at equal positions. An inverted index over positional bytes finds them:
its entries are sets of ``8 - d`` positions with the bytes there, which two
fingerprints have in common exactly if their number of shared positional bytes
reaches that minimum. So pairs below it are never met, and those met are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components, fold
from shopflow.llm.ids import split_by_ids
from shopflow.llm.settle import settle

#: Entries of up to so many fingerprints are compared side by side in one go.
SMALL = 64


def simhash(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a long.

    ASCII letters are lower-cased and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words (or null) gives 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t or b"", shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs), "<u8")
    ones = np.zeros(64, "int64")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``documents``.

    Fingerprints at ``max_distance`` or fewer differing bits are linked (at most
    7); ``component_id`` is the smallest ``doc_id`` reachable. Rows without a
    ``doc_id`` get the component of documents with their very fingerprint, or
    null if there are none. Other columns are ignored; no rows give no rows.
    """
    prints = settle(documents.select("doc_id", simhash(F.col("text"), shingle).alias("print")))
    return prints.join(_groups(prints, max_distance), "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(print, component_id, first)`` for each fingerprint of documents with an id.

    ``first`` marks the one fingerprint of a component that stands for it, which the
    document ``component_id`` has.
    """
    classes = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    links = _links(classes.select("print", F.col("print").alias("first")), max_distance)
    linked = settle(connected_components(links).join(classes, F.col("node") == F.col("print")).select("component", "doc_id", "print"))
    smallest = linked.groupBy("component").agg(F.min(F.struct("doc_id", "print")).alias("smallest"))
    tied = linked.join(smallest, "component").select("print", "smallest")
    own = F.coalesce("smallest", F.struct("doc_id", "print"))
    return classes.join(tied, "print", "left").select("print", own["doc_id"].alias("component_id"), (own["print"] == F.col("print")).alias("first"))


def _links(classes: DataFrame, max_distance: int) -> DataFrame:
    """Links between the ``first`` ids of fingerprints, enough to connect all near ones."""
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    index = classes.select(F.explode(entries).alias("entry"), "print", "first")

    def within_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, first, runs in _whole_entries(batches):
            roots = _near(prints, runs, max_distance)
            tied = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(first[tied]), pa.array(first[roots[tied]])], ["a", "b"])

    dealt = index.repartition("entry").sortWithinPartitions("entry", "print")
    return dealt.mapInArrow(within_entries, "a long, b long")


def _whole_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Fingerprints, documents and entry numbers of all entries with two members or more.

    An entry fixes all but a few bytes, so the one that is held back until its
    last row has come is bounded by the values of those bytes.
    """
    held: list[np.ndarray] = []
    for batch in (*batches, None):
        rows = np.empty((0, 3), "int64") if batch is None else np.column_stack([c.to_numpy() for c in batch.columns])
        if batch is not None and not len(rows):
            continue
        if batch is not None and (not held or held[0][0, 0] == rows[-1, 0]):
            last = np.searchsorted(rows[:, 0], rows[-1, 0]) if not held else 0
            done, held = (rows[:last], [rows[last:]]) if not held else (rows[:0], [*held, rows])
        else:
            last = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            done, held = np.concatenate([*held, rows[:last]]) if held else rows, [rows[last:]]
        entry = done[:, 0]
        same = entry[1:] == entry[:-1]
        shared = np.r_[same, False] | np.r_[False, same] if len(done) else np.zeros(0, bool)
        if shared.any():
            done = done[shared]
            yield done[:, 1], done[:, 2], np.cumsum(np.r_[0, done[1:, 0] != done[:-1, 0]])


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view("uint64"))  # of signed numbers it would count the absolute value's


def _near(prints: np.ndarray, runs: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one that near ones of its run connect it to."""
    roots = np.arange(len(prints))
    sizes = np.bincount(runs)
    at = np.flatnonzero(sizes[runs] <= SMALL)
    for step in range(1, int(sizes[sizes <= SMALL].max(initial=0))):
        at = at[at + step < len(runs)]
        at = at[runs[at] == runs[at + step]]
        close = at[_differing(prints[at], prints[at + step]) <= distance]
        fold(roots, close, close + step)
    ends = np.cumsum(sizes)
    for run in np.flatnonzero(sizes > SMALL):
        start, end = ends[run] - sizes[run], ends[run]
        roots[start:end] = start + _near_in_one(prints[start:end], distance)
    return roots


def _near_in_one(prints: np.ndarray, distance: int) -> np.ndarray:
    """As ``_near`` for one long sorted run: all pairs, or all flips if those are fewer."""
    roots, everyone = np.arange(len(prints)), np.arange(len(prints))
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [i for i in range(64) if varying >> i & 1]
    flips = [sum(1 << i for i in f) for n in range(1, distance + 1) for f in combinations(bits, n)]
    if len(prints) <= 4 * len(flips):
        for step in range(1, len(prints)):
            close = np.flatnonzero(_differing(prints[:-step], prints[step:]) <= distance)
            fold(roots, close, close + step)
            if not roots.any():
                break
        return roots
    for flip in flips:
        other = prints ^ np.int64(flip - (1 << 64) if flip >> 63 else flip)
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        hit = prints[at] == other
        fold(roots, everyone[hit], at[hit])
        if not roots.any():
            break
    return roots


def without_near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns are kept. Documents that share an id but not their text are told apart by
    their fingerprints, so a group never loses its last one. All rows without an id stay.
    """
    prints = settle(documents.select("doc_id", simhash(F.col("text"), shingle).alias("print")))
    chosen = settle(_groups(prints, max_distance).where("first").select(F.col("component_id").alias("doc_id"), "print"))
    ids = prints.groupBy("doc_id").agg(F.min("print").alias("least"), F.max("print").alias("most"))
    shared = settle(ids.where("doc_id is not null and least != most").select("doc_id"))
    rows = documents.select("doc_id", F.struct("*").alias("row"))

    def one_of_each(found: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.xxhash64(F.col("row")["text"]))
        return found.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")

    alone = rows.join(chosen, "doc_id", "left_semi").join(shared, "doc_id", "left_anti")
    # Only texts with a shared id need their fingerprint again; the others are left where they are.
    several = split_by_ids(rows, shared)[0].join(shared, "doc_id", "left_semi").withColumn("print", simhash(F.col("row")["text"], shingle))
    several = several.join(chosen, ["doc_id", "print"], "left_semi")
    stay = one_of_each(alone, "doc_id").union(one_of_each(several, "doc_id", "print"))
    return stay.union(documents.where("doc_id is null"))
