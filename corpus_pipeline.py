"""From raw documents to training sequences, stage by stage.

Toxic documents go first, then near-duplicates, so that personal data is sought and
tokens are packed only in what stays. Each stage takes ``(spark, docs, tables_dir)``
and returns the documents for the next one; the last returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopflow.llm import packing, personal, simhash, toxicity
from shopflow.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with addresses and numbers of persons replaced by their kind."""
    return personal.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in full training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
