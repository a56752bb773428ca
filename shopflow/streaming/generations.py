"""What micro-batches compute, in folders that stay few.

``<path>/from=<n>/`` is a generation: a base, which is all that older generations hold,
merged, and beside it the rows of each micro-batch from number ``n`` on. Every
``batches`` micro-batches the stream itself starts the next generation, so nothing else
writes here and nothing has to run beside it. A read opens the newest generation whose
base is complete, and so never lists more than that many micro-batches. Older ones are
left as they are and can be removed once no reader uses them.

A micro-batch replayed after a crash adds the same rows again under the same number, and
so does a base; ``merge`` must take equal rows of one number as one. Numbers rise across
checkpoints. A new checkpoint begins with an empty base, since its stream counts from the
log's start again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.folders import is_whole, numbered, write_whole

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Generations:
    """The generations at ``path``; ``merge`` turns rows of several micro-batches into one per key."""

    path: str
    merge: Merge
    batches: int = 100

    def write(self, rows: DataFrame, first: int, batch_id: int) -> None:
        """Store one micro-batch of a checkpoint whose micro-batch 0 has the number ``first``."""
        begin = first + batch_id - batch_id % self.batches
        spark = rows.sparkSession
        if not is_whole(spark, f"{self._folder(begin)}/base"):
            base = rows.limit(0) if begin == first else self.read(spark, before=begin)
            write_whole(base.withColumn("batch", F.lit(begin - 1).cast("long")), f"{self._folder(begin)}/base")
        write_whole(rows.withColumn("batch", F.lit(first + batch_id).cast("long")), f"{self._folder(begin)}/batches/number={first + batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The merged rows of the newest generation, or None if there is none.

        ``before`` passes over generations from that number on.
        """
        found = [n for n in numbered(spark, self.path, "from") if before is None or n < before]
        for begin in reversed(found):
            if is_whole(spark, f"{self._folder(begin)}/base"):
                files = spark.read.option("recursiveFileLookup", "true").parquet(self._folder(begin))
                return self.merge(files)
        return None

    def _folder(self, begin: int) -> str:
        return f"{self.path.rstrip('/')}/from={begin}"
