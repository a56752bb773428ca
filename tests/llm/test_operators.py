"""Corpus operators against brute force, libraries and round trips.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import forest, inner_products, packing, personal, sharding, simhash, urls
from shopflow.llm.codec import SPLIT, BytePairCodec
from shopflow.llm.components import connected_components
from shopflow.llm.counts import TokenCounter

TEXTS = [
    None, "", " ", "Hello", "two words", "  led by  spaces   and more ", "line\n\n  next\tone \r\n", "don't   stop",
    "Größe naïve français niño", "日本語 テキスト 🙂", "a▁b  ▁ c", "<|endoftext|> <s> x", "x" * 3000, "word " * 30000, "A b C " * 9,
    "a B c " * 9,
]
SCHEMA = "doc_id long, text string, score int, shard string, label string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a repeated row, a row without an id, and columns named like results."""
    rows = [(i, text, 1, "s", "l") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "Hello", 1, "s", "l")], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_equal_a_plain_search(spark):
    chance = random.Random(1)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(200)] + [(400 + i, 401 + i) for i in range(40)]
    expected = smallest_reachable({n for link in links for n in link}, links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    assert found == {n: c for n, c in expected.items() if any(n in link and link[0] != link[1] for link in links)}


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark, documents):
    found = simhash.near_duplicates(documents).collect()
    prints = {i: plain_simhash(text) for i, text in enumerate(TEXTS)}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, near)
    assert len(found) == len(TEXTS) + 2
    assert all(r.component_id == expected[3 if r.doc_id is None else r.doc_id] for r in found)
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in found if r.doc_id is not None)
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(expected.values())) and None in ids


def test_different_texts_with_one_id_both_stay(spark):
    texts = ["one two three four", "a wholly different text", "one two three four", "nothing like the others here", "a wholly different text"]
    frame = spark.createDataFrame(list(zip([5, 5, 5, 6, 9], texts)), "doc_id long, text string")
    kept = sorted((r.doc_id, r.text) for r in simhash.without_near_duplicates(frame).collect())
    assert kept == [(5, texts[1]), (5, texts[0]), (6, texts[3])]


def test_near_fingerprints_of_a_large_group_are_all_linked():
    chance = np.random.default_rng(2)
    prints = np.unique(chance.integers(0, 1 << 12, 700) | (5 << 40))
    roots = simhash._near(prints, np.zeros(len(prints), int), 3)
    near = [(a, b) for a, b in combinations(range(len(prints)), 2) if int(prints[a] ^ prints[b]).bit_count() <= 3]
    assert dict(enumerate(roots)) == smallest_reachable(range(len(prints)), near)


def some_vectors(spark):
    chance = np.random.default_rng(4)
    base = chance.standard_normal((300, 12))
    near = base[:60] + 0.1 * chance.standard_normal((60, 12))
    rows = [(i, v.tolist(), int(i) % 3) for i, v in enumerate([*base, *near, *base[:20]])]
    odd = [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, [1.0] * 12, None), (905, [], 1)]
    return rows, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")


def test_top_inner_products_equal_all_products(spark):
    rows, frame = some_vectors(spark)
    whole = frame.where("vec_id < 900").select("vec_id", F.transform("embedding", lambda x: F.floor(100 * x)).alias("embedding"))
    found = inner_products.top_inner_products(whole, F.col("vec_id") % 50 == 0, k=5).collect()
    whole = {i: np.floor(100 * np.array(v)).astype(int) for i, v, _ in rows}
    expected = set()
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert inner_products.top_inner_products(frame.where("vec_id > 2000"), F.lit(True)).count() == 0


def test_forest_finds_the_near_vectors(spark):
    rows, frame = some_vectors(spark)
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a, b in combinations(units, 2) if a % 3 == b % 3 and units[a] @ units[b] >= 0.93]
    found = {r.vec_id: r for r in forest.near_vectors(frame).collect()}
    counted = {i: sum(i in link for link in links) for i in units}
    assert all(found[i].n_links <= counted[i] for i in units)
    assert sum(found[i].n_links for i in units) >= 0.9 * sum(counted.values()) > 0
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert forest.near_vectors(frame.where("vec_id > 2000")).count() == 0


def test_packed_pieces_hold_each_token_once_in_full_sequences(documents, nothing):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = packing.pack(documents.where("doc_id is not null").distinct(), vocabulary("byte_bpe_50k.json")).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        size = sum(p.length for p in own)
        assert size <= 2048 and size.bit_count() == 1
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    assert packing.pack(nothing, vocabulary("byte_bpe_50k.json")).count() == 0


def test_shards_are_even_numbered_without_gaps_and_whole(spark, documents, nothing):
    chance = random.Random(5)
    texts = ["é" * chance.randrange(50) + "x" * chance.randrange(900) for _ in range(3000)] + ["copied " * 20] * 2000
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_by_bytes(frame, 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard").slot)
    assert sorted(found.text_crc32) == sorted(zlib.crc32(t.encode()) for t in texts)
    assert sharding.shard_by_bytes(documents).count() == len(TEXTS) + 2
    assert sharding.shard_by_bytes(nothing).count() == 0


def test_urls_are_judged_by_rules_then_terms(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    cases = {
        None: ("", "", None, "allow"),
        "no scheme/free-bets": ("", "", None, "block"),
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en": ("example.org", "/en", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "https://casino.example.net/": ("casino.example.net", "/", None, "block"),
        "https://m.ads-track.example.com/en/1": ("m.ads-track.example.com", "/en/1", None, "block"),
        "http://spam-farm.example.com/2": ("spam-farm.example.com", "/2", None, "block"),
        "http://www.example.com/free?page=2&ref=x": ("www.example.com", "/free", None, "allow"),
        "https://freedom.example.net/pillsbury/free": ("freedom.example.net", "/pillsbury/free", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in urls.judge_pages(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_personal_spans_and_redaction(spark, documents, nothing):
    text = "Mail a.b@example.com_c@example.org, call +1 (555) 010-0000 or 10.0.0.256 10.0.0.25. Card 4111 1111 1111 1111, not 4111111111111112."
    frame = spark.createDataFrame([(1, text, 0), (2, None, 0)], "doc_id long, text string, n_chars long")
    plain = personal.personal_spans(frame).where("row.doc_id = 1").first().plain
    assert [(personal.KINDS[s.kind], text[s.start : s.end]) for s in plain] == [
        ("email", "a.b@example.com"), ("email", "_c@example.org"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0000"),
    ]
    clean = {r.doc_id: r for r in personal.redact(frame).collect()}
    assert clean[1].text.startswith("Mail [EMAIL][EMAIL], call [PHONE] or ") and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None
    assert personal.redact(documents).exceptAll(documents).count() == 0
    assert personal.redact(nothing).columns == nothing.columns


def test_equal_digits_are_judged_by_their_surroundings(spark):
    cases = {
        "Please call 555-010-7890 today": "Please call [PHONE] today", "We sent order 555-010-7890 today": None,
        "Part number 555-010-7890 is sold out": None, "Her phone number is (555) 010-7890.": "Her phone number is [PHONE].",
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal.redact(frame).collect()}
    assert found == {i: clean or text for i, (text, clean) in enumerate(cases.items())}


def test_national_numbers_and_written_out_addresses_are_redacted(spark):
    cases = {
        "Ruf 030 1234567 an": "Ruf [PHONE] an", "le 01 23 45 67 89.": "le [PHONE].", "hoy 612 34 56 78": "hoy [PHONE]",
        "Bestellnummer 030 1234567": None, "habitantes 612 345 678 en": None, "on 2024-01-02 10:20:30": None,
        "to jo.doe (at) example (dot) com": "to [EMAIL]", "jo at example dot org.": "[EMAIL].", "meet at noon. Dot com": None,
        "from 10[.]0[.]0[.]25 or 2001:db8::1": "from [IP] or [IP]", "std::vector a::b": None,
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal.redact(frame).collect()}
    assert found == {i: clean or text for i, (text, clean) in enumerate(cases.items())}


def test_spans_depend_on_the_text_alone_and_on_more_than_the_format(spark):
    # None of these phrases is among the examples that the trees learn from.
    cases = {
        "Reach me on 555-010-1234 today": "Reach me on [PHONE] today", "look at example dot matrix printers": None,
        "meet me at home dot not there": None, "My tel 2125550101": "My tel [PHONE]", "Ring 0049 30 1234567 now": "Ring [PHONE] now",
        "llámame al 655 12 34 56": "llámame al [PHONE]", "ISBN 9783161484100": None, "our order 0221 9876543": None, "within 1700000000 seconds": None,
        "write to mary.smith (at) uni-koeln (dot) de please": "write to [EMAIL] please", "population 612 345 678 people": None,
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    crowd = spark.range(80).selectExpr("id + 100 AS doc_id", "if(id % 2 = 0, 'Ruf +49 30 1234567' || id % 10, 'a' || id || '@example.com 1 + 1 = 2') AS text")
    for table in (frame, frame.union(crowd)):
        found = {r.doc_id: r.text for r in personal.redact(table).where("doc_id < 100").collect()}
        assert found == {i: clean or text for i, (text, clean) in enumerate(cases.items())}


def test_long_runs_of_digits_and_letters_are_searched(spark):
    texts = ["1" * 200_000, "1.1." * 20_000, "a" * 300_000 + "@", "a.b." * 20_000 + "@x"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal.personal_spans(frame).count() == 4


def test_codec_returns_the_bytes(documents):
    codec = BytePairCodec(vocabulary("byte_bpe_multi_50k.tiktoken"))
    found = documents.select("text", codec.encode(F.col("text")).alias("ids")).select("text", codec.decode(F.col("ids")).alias("back"))
    digests = [(hashlib.md5((r.text or "").encode()).digest(), hashlib.md5(r.back).digest()) for r in found.collect()]
    assert len(digests) == len(TEXTS) + 2 and all(a == b for a, b in digests)


def test_codec_round_trip_encodes_and_decodes_alike(documents, nothing):
    codec = BytePairCodec(vocabulary("byte_bpe_multi_50k.tiktoken"))
    both = documents.select("text", codec.encode(F.col("text")).alias("ids"), codec.round_trip(F.col("text")).alias("coded"))
    for r in both.collect():
        assert r.coded.ids == r.ids and bytes(r.coded.bytes) == (r.text or "").encode()
    assert nothing.select(codec.round_trip(F.col("text"))).count() == 0


def test_ids_equal_the_library_also_with_long_white_space(spark):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in TEXTS] + [f"a{space * 70_000}b c{space * 66_000}" for space in (" ", "\n", "\u3000", " \t")]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = frame.select("doc_id", BytePairCodec(path).encode(F.col("text")).alias("ids")).collect()
    assert all(r.ids == library.encode_ordinary(texts[r.doc_id]) for r in found)

    # The library gives up on these; a run is one match of its pattern, but for a last blank before a word.
    run = " " * 2_000_000
    texts = [run, run + "x", "x" + run, f"x{run}x"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in frame.select("doc_id", BytePairCodec(path).encode(F.col("text")).alias("ids")).collect()}
    whole, most, word = library._encode_single_piece(run), library._encode_single_piece(run[1:]), library.encode_ordinary(" x")
    x = library.encode_ordinary("x")
    assert found == {0: whole, 1: most + word, 2: x + whole, 3: x + most + word}
    packed = packing.pack(frame, vocabulary("byte_bpe_50k.json")).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert [r.n == r["all"] > 1 for r in packed.collect()] == [True] * 4


def test_token_counts_equal_the_library_at_every_word_and_budget(documents):
    counter = TokenCounter(vocabulary("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    rows = documents.select(
        "text", counter.tokens(F.col("text")).alias("n"), counter.prefix_counts(F.col("text")).alias("prefixes"),
        counter.fitting(F.col("text"), 5).alias("fitting"),
    ).collect()
    for r in rows:
        text = r.text or ""
        assert r.n == len(library.encode(text))
        if len(text) < 100:
            assert all(p.tokens == len(library.encode(text[: p.chars])) for p in r.prefixes)
            fitting = [i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= 5]
            assert r.text is None or r.fitting == text[: fitting[-1]]
