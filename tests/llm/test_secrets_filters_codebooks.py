"""Secret scans, filter audits and vector codes against plain Python versions.

All texts, passwords and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import codebooks, jobs, secrets

HEX = "0123456789abcdef"


def made_up_key(chance, alphabet, length):
    return "".join(chance.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def models(spark):
    return secrets.fit(secrets.labelled_strings(spark))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of small tables with nulls, repeated rows and columns named like results."""
    chance = random.Random(1)
    texts = [None, "", " ", "é\U0001f642 token = abc", "secret: token = abcdefgh", "a" * 50, "x# " * 300, "TOKEN:'a.b-c_d=' AKIA" + "A1" * 9]
    for i in range(300):
        words = chance.choices([f"w{j}" for j in range(40)] + ["ABC", "|", "api_key=0123456", "passwd : x", "Secret='/+=.-_'", "pass word=1"], k=chance.randrange(1, 160))
        if i % 7 == 0:
            words.insert(0, "AKIA" + made_up_key(chance, "ABC123", chance.randrange(12, 20)))
        if i % 5 == 0:
            words.append("token=" + made_up_key(chance, HEX, chance.randrange(20, 44)))
        texts.append(chance.choice([" ", "\n", "\t  "]).join(words))
    texts += texts[20:80]
    rows = [(i, text, chance.choice(["en", "de", None, ""]), 1, "s") for i, text in enumerate(texts)]
    rows += [rows[3], rows[40], (None, "Hello", "en", 1, "s"), (None, "Hello", None, 1, "s")]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, 350, 2)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, part int, filter string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    numbers = np.random.default_rng(2)
    vectors = [v.tolist() for v in np.concatenate([numbers.standard_normal((500, 16)), numbers.standard_normal((1, 16)).repeat(40, 0)])]
    odd = [None, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    embeddings = [(7 * i % 541, v, None if i % 11 == 0 else i % 4, "c") for i, v in enumerate(vectors + odd)]
    embeddings += [embeddings[5]]
    spark.createDataFrame(embeddings, "vec_id long, embedding array<float>, label int, code string").repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="module")
def no_rows(spark, tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_of_a_table(spark, tables, no_rows):
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.secret_data(spark, tables).collect()
    expected = []
    for row in documents:
        spans = plain_secrets(row.text or "")
        listed = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        expected.append((row.doc_id, *(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(listed.encode()).hexdigest()))
        if row.doc_id == 4:
            assert not spans
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in found)
    for row in found:
        own = row.spans.split(",") if row.spans else []
        plain = ",".join(s for s in own if not s.startswith("random:"))
        assert hashlib.sha256(plain.encode()).hexdigest() == row.base_sha256
        assert [int(s.split(":")[1]) for s in own] == sorted(int(s.split(":")[1]) for s in own)
    assert jobs.secret_data(spark, no_rows).count() == 0


def spans_of(spark, models, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secrets.secret_spans(frame, models).select("row.doc_id", "spans").collect()
    return [r.spans for r in sorted(rows, key=lambda r: r.doc_id)]


def test_random_strings_are_told_from_identifiers(spark, models):
    chance = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = [made_up_key(chance, letters + extra, chance.randrange(24, 60)) for extra in ("", "+/", "-_") for _ in range(100)]
    keys = [key for key in keys if re.search("[0-9]", key)]
    found = spans_of(spark, models, [f"Use {key} here" for key in keys])
    assert sum([(s.start, s.end) for s in spans] == [(4, 4 + len(key))] for key, spans in zip(keys, found)) >= 0.95 * len(keys)
    ordinary = [
        "/2024/10/31/why-we-moved-to-the-mountains", "getHttpServletRequest2Wrapper", "MAX_NUMBER_OF_RETRIES_3", "winter-jacket-mens-size-42-blue",
        "20241031120000123456", "checkpoint_epoch_12_step_3000", "Donaudampfschifffahrt1829", "quarterly-results-2023-q4-final",
        "550e8400-e29b-41d4-a716-446655440000", "=====================1", "IMG_20230714_183000_edited", "/wiki/Thirty_Years_War_1618",
        "Xylophone_Quartz_jukebox_7", "AbstractSingletonProxyFactoryBean2", "kubernetes-ingress-nginx-controller-v1", "/2021/03/08/gemuesesuppe-mit-brot",
    ]
    assert not any(spans_of(spark, models, [f"See {name} there" for name in ordinary]))


def test_random_strings_beside_plain_secrets_are_left_to_them(spark, models):
    key = "q7Rk2ZpX9vLm4TbN8wYc3HdF"
    text = f"token={key} {key} AKIA{'B2' * 8}/{key}"
    assert [(secrets.KINDS[s.kind], s.start, s.end) for s in spans_of(spark, models, [text])[0]] == [
        ("assign", 0, 30), ("random", 31, 55), ("access", 56, 76),
    ]


def test_without_labelled_strings_nothing_is_random(spark):
    models = secrets.fit(spark.createDataFrame([(None, 1), ("", 0), ("x", None)], "string string, secret int"))
    assert spans_of(spark, models, ["q7Rk2ZpX9vLm4TbN8wYc3HdF"]) == [[]]


def test_very_long_texts_are_searched(spark, models):
    texts = ["a1" * 500_000, "token" + " " * 1_000_000, "secret=abcdef " * 20_000, "a" * 1_000_000, "x7 " * 300_000, "AKIA" * 200_000]
    assert [len(spans) for spans in spans_of(spark, models, texts)] == [1, 0, 20_000, 1, 0, 1]


def plain_audit(documents, labels):
    known = {r.doc_id: r for r in labels}
    first = {}
    for r in documents:
        if r.doc_id is not None:
            first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    judged = []
    for r in documents:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": r.doc_id is not None and r.doc_id > first[text],
        }
        label = known.get(r.doc_id)
        judged.append((r.lang or "", {f for f in fails if fails[f]}, label is not None and label.quality == 1, label is not None and label.toxic == 1))
    found = {}
    for part in {j[0] for j in judged}:
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if name in j[1]]
                left = [j for j in left if name not in j[1]]
                failing = [j[1] for j in judged if j[0] == part and name in j[1]]
                shares[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), failing.count({name}), sum(j[2] for j in gone), sum(j[3] for j in gone),
                ]
        for (own, order, step), row in found.items():
            if own == part:
                row.append(shares[order[step - 1]])
    return found


def test_filter_interactions_equal_applying_every_order(spark, tables, no_rows):
    found = jobs.filter_interactions(spark, tables).collect()
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet").collect() for name in ("documents", "labels"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r.part, r.filter_order, r.step): [r[c] for c in counts] for r in found} == plain_audit(documents, labels)
    assert len(found) == 3 * 600
    assert jobs.filter_interactions(spark, no_rows).count() == 0


def test_failing_rows_of_the_filter_audit_are_not_broadcast(spark, tables):
    """However small they are when stored, each stands for many sets of earlier filters."""
    plan = jobs.filter_interactions(spark, tables)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftAnti" in line or "LeftSemi" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in join for join in joins)


def plain_codes(rows):
    """Codebooks, and rows of (vec_id, code, error, label), by comparing every part with every entry."""
    kept = [r for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    kept.sort(key=lambda r: r.vec_id)
    parts = np.floor(4096 * np.array([r.embedding for r in kept], "float64")).astype(int).reshape(len(kept), 8, -1)
    books = parts[:16].copy()

    def nearest():
        squares = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        return squares.argmin(axis=1), squares.min(axis=1).sum(axis=1)

    for _ in range(6):
        codes, _ = nearest()
        for part in range(8):
            for entry in range(len(books)):
                own = parts[codes[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)
    codes, errors = nearest()
    digest = hashlib.sha256(",".join(str(x) for part in range(8) for entry in books for x in entry[part]).encode()).hexdigest()
    return digest, [(r.vec_id, bytes(c.tolist()).hex(), int(e), r.label) for r, c, e in zip(kept, codes, errors)]


def test_vector_codes_equal_comparing_everything(spark, tables, no_rows):
    found = jobs.vector_codes(spark, tables).collect()
    digest, rows = plain_codes(spark.read.parquet(f"{tables}/embeddings.parquet").collect())
    by_label = {label: sum(r[2] for r in rows if r[3] == label) for label in {r[3] for r in rows}}
    assert sorted(tuple(r) for r in found) == sorted((i, code, error, by_label[label], digest) for i, code, error, label in rows)
    assert jobs.vector_codes(spark, no_rows).count() == 0


def test_whole_subtrees_get_the_entry_that_each_point_has():
    numbers = np.random.default_rng(5)
    points = (numbers.standard_normal((3000, 4)) * 300 + 5000 * numbers.integers(0, 4, (3000, 1))).astype(int)
    order, radii, nodes = codebooks._grow(points)
    sizes = nodes[:, 1] - nodes[:, 0]
    assert sorted(order) == list(range(3000)) and sizes[0] == 3000
    for radius, (begin, end, child, last) in zip(radii, nodes):
        away = np.linalg.norm(points[order[begin:end]] - points[order[begin]], axis=1)
        assert away.max() <= radius and (child == last or (sizes[child:last].sum() == end - begin and (radii[child:last] <= radius / 2).all()))
    book = points[[5, 600, 600, 70]]
    begin, end, entry = codebooks._nearest(points[order], radii, nodes, book)
    expected = ((points[order][:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
    assert (end - begin).sum() == 3000 and all((expected[b:e] == k).all() for b, e, k in zip(begin, end, entry))
    assert len(begin) < 1000


def test_fewer_vectors_than_entries_and_far_components(spark):
    frame = spark.createDataFrame([(2, [1 << 40, 3], "a"), (1, [0, 4], None)], "vec_id long, vector array<long>, error string").withColumnRenamed("error", "note")
    books, codes = codebooks.compress(frame, parts=2, entries=4, rounds=2)
    assert books.tolist() == [[[0], [codebooks.LARGEST]], [[4], [3]]]
    assert sorted((r.vec_id, r.note, bytes(r.code), r.error) for r in codes.collect()) == [(1, None, b"\0\0", 0), (2, "a", b"\1\1", 0)]


def test_labelled_strings_repeat(spark):
    first, again = (secrets.labelled_strings(spark, 200).agg(F.sum(F.xxhash64("string", "secret").cast("decimal(38,0)"))).first()[0] for _ in range(2))
    assert first == again
