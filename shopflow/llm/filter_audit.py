"""How filters of a corpus act on one another, in every order of applying them.

The ids of the documents that fail a filter are stored as a relation of its own. What a
filter removes after others is its relation without the ids in theirs (a left-anti join);
what it would have removed, had they not come first, are the ids in both (a left-semi
join). That depends on which filters came before, not on their order, so each set of
earlier filters is worked out once, for all at the same time. Texts are read once.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import work_dir

COUNTS = ("removed", "good_lost", "toxic_lost")


def audit_filters(documents: DataFrame, labels: DataFrame, conditions: dict[str, Column], copies: str, part: str) -> DataFrame:
    """Counts for each part of the corpus, order of the filters and step.

    ``conditions`` says by column which of ``documents`` (doc_id, text, ...) fail a filter;
    a null condition isn't failed. One more filter, named ``copies``, fails each document
    whose text a smaller ``doc_id`` has too. ``part`` names the column that divides the
    corpus, null being ``''``. ``labels`` has ``doc_id``, ``quality`` and ``toxic``.

    Returns, with zeros, ``part``, ``filter_order`` (the filters' names joined), ``step``
    (from 1), ``filter`` and these numbers of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` ones that fail its filter but were removed earlier,
    ``unique_fails`` that fail no other filter, ``good_lost`` and ``toxic_lost`` of those
    removed, and ``shapley``, what the filter removes in all orders together.

    Null texts count as empty. Every row counts, repeated ones too. Those without an id are
    nobody's copies and have no labels. Of several labels of one id, the larger holds.
    """
    folder = work_dir(documents.sparkSession, "filter_audit")
    names = [*conditions, copies]
    rows, failing = _store_failing(documents, labels, conditions, copies, part, folder)

    everything = F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))
    bits = F.element_at(F.create_map(*(F.lit(x) for i, name in enumerate(names) for x in (name, 1 << i))), F.col("filter"))
    marked = failing.withColumn("bit", bits)
    gone = marked.select("row", F.explode(F.filter(everything, lambda earlier: earlier.bitwiseAND(F.col("bit")) != 0)).alias("earlier"))
    due = marked.select("*", F.explode(F.filter(everything, lambda earlier: earlier.bitwiseAND(F.col("bit")) == 0)).alias("earlier"))
    # Stored, the relation is small, but each row stands for half of all sets, so both sides are always sorted and merged.
    gone = gone.hint("merge")
    case = ["part", "filter", "earlier"]
    removed = due.join(gone, ["row", "earlier"], "left_anti").groupBy(case).agg(
        F.count("*").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost")
    )
    redundant = due.join(gone, ["row", "earlier"], "left_semi").groupBy(case).agg(F.count("*").alias("redundant"))

    steps = rows.groupBy("part").agg(F.count("*").alias("total")).select("part", "total", F.inline(_steps(names)))
    counted = steps.join(removed, case, "left").join(redundant, case, "left").fillna(0, [*COUNTS, "redundant"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    own = Window.partitionBy("part", "filter")
    return counted.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        "redundant",
        F.max(F.when(F.col("last"), F.col("removed"))).over(own).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(own).alias("shapley"),
    )


def _store_failing(documents: DataFrame, labels: DataFrame, conditions: dict[str, Column], copies: str, part: str, folder: str):
    """All rows, and the relation of failing ones for each filter, written to ``folder``."""
    spark = documents.sparkSession
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.max((F.col(name) == 1).cast("long")).alias(to) for name, to in (("quality", "good"), ("toxic", "toxic")))
    )
    failed = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in conditions.items())))
    marked = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        failed.alias("failed"),
    )
    marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    # The first id of each text is found before any join, so a text with many copies meets in no task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    copied = rows.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti")
    columns = ["row", "part", "good", "toxic"]
    failing = rows.select(*columns, F.explode("failed").alias("filter")).union(copied.select(*columns, F.lit(copies)))
    failing.write.partitionBy("filter").parquet(f"{folder}/failing")
    schema = "row long, part string, good long, toxic long, filter string"
    return rows, spark.read.schema(schema).parquet(f"{folder}/failing")


def _steps(names: list[str]) -> Column:
    """Every step of every order, with the filters before it as bits."""
    steps = []
    for order in permutations(range(len(names))):
        for step, i in enumerate(order):
            steps.append({
                "filter_order": "".join(names[j] for j in order), "step": step + 1, "filter": names[i],
                "earlier": sum(1 << j for j in order[:step]), "last": step == len(names) - 1,
            })
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: string, earlier: int, last: boolean>>")
