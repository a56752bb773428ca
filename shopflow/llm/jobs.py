"""The operators applied to a folder of tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import codebooks, filter_audit, forest, inner_products, packing, personal, secrets, sharding, simhash, toxicity, urls
from shopflow.llm.codec import BytePairCodec
from shopflow.llm.counts import TokenCounter
from shopflow.llm.vectors import usable
from shopflow.session import read_table

#: Which sites and sections to take or leave, whatever their addresses say.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Runs of anything but the six white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Tokens that a model reads at once.
CONTEXT_LIMIT = 4096


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a hash of the id, is held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens laid into full training sequences."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each web page, by its address."""
    return urls.judge_pages(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    codec = BytePairCodec(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    documents = read_table(spark, tables_dir, "documents")
    coded = documents.select("doc_id", codec.round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds the context."""
    counter = TokenCounter(_tokenizer("piece_bpe_32k.model"))
    documents = read_table(spark, tables_dir, "documents")
    counted = documents.select("doc_id", "text", counter.tokens(F.col("text")).alias("n_tokens"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal data: counts and places by kind."""
    found = personal.personal_spans(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*(F.lit(kind) for kind in personal.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("row")["doc_id"].alias("doc_id"),
        *(number(i).alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)),
        F.sha2(listed("plain"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, scored in whole numbers."""
    vectors = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("embedding"))
    return inner_products.top_inner_products(whole, F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with one label and nearly one direction."""
    return forest.near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def secret_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has secrets: counts and places by kind."""
    models = secrets.fit(secrets.labelled_strings(spark))
    found = secrets.secret_spans(read_table(spark, tables_dir, "documents"), models)
    kinds = F.array(*(F.lit(kind) for kind in secrets.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col("row")["doc_id"].alias("doc_id"),
        *(number(i).alias(f"n_{kind}") for i, kind in enumerate(secrets.KINDS[:-1])),
        F.sha2(listed("plain"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, by language.

    A rejects short texts, B repetitive ones, C those in capitals, D those with signs of
    markup or tables, and E copies.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").withColumn("words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    conditions = {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return filter_audit.audit_filters(documents, read_table(spark, tables_dir, "labels"), conditions, copies="E", part="lang")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-byte codes of all vectors, with their errors and the codebooks' digest."""
    vectors = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    whole = vectors.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(4096 * x.cast("double"))).alias("vector"))
    books, codes = codebooks.compress(whole, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = codes["label"].eqNullSafe(by_label["label"])
    return codes.join(by_label, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
