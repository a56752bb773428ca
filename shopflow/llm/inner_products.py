"""Exact search for the largest inner products, with bounds that save most of the work.

Vectors are rotated so that their first coordinates carry most of their length,
and each group of them is taken by descending length. After a few coordinates the
Cauchy-Schwarz inequality bounds what the others can add; vectors that can't reach
a query's best scores are dropped, and once a group's longest remaining vector is
too short for every query, so are the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.settle import settle
from shopflow.llm.vectors import matrix, usable

#: Queries and vectors that meet in one task, and vectors that it takes at once.
QUERIES, VECTORS, BLOCK = 2048, 8192, 1024
#: Vectors that the rotation is fitted to, and long ones that every query meets first.
SAMPLE, LONGEST = 4096, 512


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``, a list of integers whose inner products
    stay below 2**53; ``is_query`` picks the queries among them. Ties go to the smaller
    ``vec_id``, and there are fewer than ``k`` rows where there are fewer vectors. Only
    vectors of equal length meet. Rows without an id, or with a vector that is null, empty
    or holds nulls take no part; repeated rows count once. Any sample gives the same
    result, since the rotation only decides how soon a vector can be dropped.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows = settle(
        vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>"), is_query.alias("is_query"))
        .distinct()
        .select("*", F.size("embedding").alias("width"), length.alias("length"))
    )
    sizes = rows.groupBy("width").agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).collect()
    found = [_search(rows.where(F.col("width") == s["width"]), s["all"], s["queries"], k) for s in sizes if s["queries"]]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = found[0]
    for other in found[1:]:
        best = best.union(other)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, n_rows: int, n_queries: int, k: int) -> DataFrame:
    """The best of each group of vectors for each group of queries."""
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    rotation = np.linalg.svd(matrix(sample["embedding"]).astype(float), full_matrices=True)[2].T
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "embedding").toArrow()
    long_ids, long_vectors = longest["vec_id"].to_numpy(), matrix(longest["embedding"]).astype(float)

    def best_of(table: pa.Table) -> pa.Table:
        ids, all_vectors = table["vec_id"].to_numpy(), matrix(table["embedding"]).astype(float)
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        search = _Search(ids[asks], all_vectors[asks], rotation, k)
        if asks.any() and not asks.all():
            search.reach(long_ids, long_vectors)
            search.take(ids[~asks], all_vectors[~asks])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), search.best)))

    query_groups, vector_groups = math.ceil(n_queries / QUERIES), math.ceil(n_rows / VECTORS)
    group = F.xxhash64("vec_id", F.lit("group"))
    every = {n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (query_groups, vector_groups)}
    asked = rows.where("is_query").select(
        "vec_id", "embedding", F.lit(True).alias("asks"), F.pmod(group, F.lit(query_groups)).alias("q"), every[vector_groups].alias("v")
    )
    searched = rows.select(
        "vec_id", "embedding", F.lit(False).alias("asks"), every[query_groups].alias("q"), F.pmod(group, F.lit(vector_groups)).alias("v")
    ).select("vec_id", "embedding", "asks", "q", "v")
    return asked.union(searched).groupBy("q", "v").applyInArrow(best_of, "query_id long, vec_id long, score long")


class _Search:
    """Keeps the ``k`` best vectors of each query while more come."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self._ids, self._queries, self._rotation, self._k = ids, queries, rotation, k
        self._turned, self._lengths = queries @ rotation, np.linalg.norm(queries, axis=1)
        self._least = np.full(len(ids), -np.inf)
        self.best = tuple(np.empty(0, "int64") for _ in range(3))

    def reach(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Learn from some vectors what score each query's best will reach at least."""
        scores = np.where(self._ids[:, None] == ids, -np.inf, self._queries @ vectors.T)
        if len(ids) > self._k:
            self._least = np.partition(scores, -self._k, axis=1)[:, -self._k]

    def take(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(ids), BLOCK):
            block = order[at : at + BLOCK]
            asking = np.flatnonzero(self._lengths * lengths[block[0]] * (1 + 1e-9) + 1 >= self._least)
            if not len(asking):
                break
            self._add(asking, ids[block], vectors[block])

    def _add(self, asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        turned, width = vectors @ self._rotation, vectors.shape[1]
        partial, kept = np.zeros((len(asking), len(ids))), np.arange(len(ids))
        steps = [width // 4, width // 2, 3 * width // 4]
        for start, end in zip([0, *steps], steps):
            partial += self._turned[asking, start:end] @ turned[kept, start:end].T
            rest = np.outer(np.linalg.norm(self._turned[asking, end:], axis=1), np.linalg.norm(turned[kept, end:], axis=1))
            slack = 1 + 1e-9 * self._lengths[asking].max() * np.abs(vectors).max() * width
            open_pairs = partial + rest + slack >= self._least[asking, None]
            rows, columns = open_pairs.any(axis=1), open_pairs.any(axis=0)
            asking, kept, partial = asking[rows], kept[columns], partial[np.ix_(rows, columns)]
            if not len(asking):
                return
        scores = self._queries[asking] @ vectors[kept].T
        fits = (scores >= self._least[asking, None]) & (self._ids[asking, None] != ids[kept])
        q, v = np.nonzero(fits)
        new = (self._ids[asking[q]], ids[kept[v]], scores[q, v].astype("int64"))
        self._keep(*(np.concatenate(pair) for pair in zip(self.best, new)))

    def _keep(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        top = rank < self._k
        self.best = queries[top], ids[top], scores[top]
        full = rank == self._k - 1
        reached = dict(zip(queries[full].tolist(), scores[full].tolist()))
        self._least = np.maximum(self._least, [reached.get(q, -np.inf) for q in self._ids.tolist()])
