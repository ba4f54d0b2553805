"""Filter audit, vector codes and jump shards against brute force, on made-up rows (odd ones included)."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import filter_audit, hash_shards, vector_codes
from strata.llm import text as tx

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, lang string, text string, n_words string, part string, shard string"


@pytest.fixture(scope="module")
def rows():
    """(doc_id, lang, text): copies, missing values, text in capitals, long words and many short ones."""
    random = np.random.default_rng(3)
    texts = [None, "", " \t\n", "A", "é日本 👩‍👩 É", "x" * 9000, "ab " * 4000, "SHOUT " * 150, "a|b"]
    texts += ["x" * 70 + "1 " + "x" * 70 + "2 " + "x" * 70 + "1"]
    for n in (99, 100, 101, 400):
        texts.append(" ".join(f"w{i}" for i in range(n)))
        texts.append(" ".join(f"w{i}" for i in random.integers(0, n, n)) + " #")
    langs = ["en", "fr", "", None]
    made = [(i, langs[i % 4], t) for i, t in enumerate(texts * 3)]
    return [*made, (None, "en", "A"), (None, "en", "A"), (7, "xx", "other text of the same id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "n", "p", "s") for r in rows], DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def labels(spark):
    marks = [(i, i % 2, (i // 2) % 2) for i in range(0, 40, 3)]
    return spark.createDataFrame([*marks, (3, None, None), (None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")


def failures(rows) -> list[str]:
    first: dict = {}
    for doc, _, text in rows:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    result = []
    for doc, _, text in rows:
        words, text = WORD.findall(text or ""), text or ""
        fails = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            doc is not None and first[text] < doc,
        ]
        result.append("".join(letter for letter, failed in zip("ABCDE", fails, strict=True) if failed))
    return result


def test_every_order_of_filters_is_replayed(docs, labels, rows):
    good = {r.doc_id for r in labels.where("quality = 1 AND doc_id IS NOT NULL").collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1 AND doc_id IS NOT NULL").collect()}
    by_part = defaultdict(list)
    for (doc, lang, _), fails in zip(rows, failures(rows), strict=True):
        by_part[lang or ""].append((doc, fails))
    expected, removed_by = {}, Counter()
    for part, members in by_part.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                removed = [m for m in left if letter in m[1]]
                redundant = sum(letter in fails for _, fails in members) - len(removed)
                left = [m for m in left if letter not in m[1]]
                removed_by[part, letter] += len(removed)
                expected[part, order, step] = [
                    len(left), len(removed), redundant, sum(fails == letter for _, fails in members),
                    sum(doc in good for doc, _ in removed), sum(doc in toxic for doc, _ in removed),
                ]
    for (part, order, step), counts in expected.items():
        counts.append(removed_by[part, order[step - 1]])
    found = filter_audit.audit_orders(filter_audit.count_failures(docs, labels)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected


def test_audit_of_no_documents_is_empty(docs, labels):
    assert filter_audit.audit_orders(filter_audit.count_failures(docs.where("false"), labels)).count() == 0


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    """With one hash for all words, only the comparison of bytes separates them."""
    words = [b"a", b"b", b"ab", b"a", b"x" * 70, b"x" * 69 + b"y", b"x" * 70, b"12345678", b"12345679"]
    data = np.frombuffer(b" ".join(words), np.uint8)
    texts = tx.TextSlice(data, np.array([0, 4, len(data)]))
    monkeypatch.setattr(tx.Rolling, "runs", lambda _, start, end: np.zeros(len(start), np.uint64))
    _, start, end = filter_audit.transduce(texts)
    assert filter_audit.distinct_words(texts, start, end).tolist() == [2, 6]


def test_shards_follow_the_key_and_slots_have_no_gaps(spark, docs, rows):
    found = hash_shards.shard_documents(docs).collect()
    sizes = Counter((doc, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, _, text in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == sizes
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, hash_shards.SHARDS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id is None}) == 1
    assert hash_shards.shard_documents(docs.where("false")).count() == 0


def test_slots_do_not_depend_on_partitions(spark, docs):
    unique = docs.where("doc_id IS NOT NULL AND lang <> 'xx'")
    once = {r.doc_id: r.slot for r in hash_shards.shard_documents(unique).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert {r.doc_id: r.slot for r in hash_shards.shard_documents(unique.repartition(2)).collect()} == once
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("shards", [1, 2, 31, 1000])
def test_one_more_shard_takes_its_share_and_moves_nothing_else(spark, shards):
    key = F.col("id")
    both = spark.range(20000).select(hash_shards.jump_shard(key, shards).alias("old"), hash_shards.jump_shard(key, shards + 1).alias("new"))
    moved, wrong, low, high = both.agg(
        F.count_if(F.col("old") != F.col("new")),
        F.count_if((F.col("old") != F.col("new")) & (F.col("new") != shards)),
        F.min("old"),
        F.max("old"),
    ).first()
    share = 20000 / (shards + 1)
    assert wrong == 0 and (low, high) == (0, shards - 1)
    assert abs(moved - share) < 5 * math.sqrt(share) + 1


def brute_codes(vectors: list[tuple[int | None, list[float]]]) -> tuple[dict, list[int]]:
    order = sorted(vectors, key=lambda v: (v[0] is None, v[0] or 0, v[1]))
    whole = np.floor(np.array([v for _, v in order]) * 1024).astype(np.int64)
    width = whole.shape[1] // 4
    codes, errors, books = [], 0, []
    for p in range(4):
        parts = whole[:, p * width : (p + 1) * width]
        book = parts[:256].copy()
        for turn in range(5):
            apart = ((parts[:, None] - book[None]) ** 2).sum(2)
            nearest = apart.argmin(1)
            if turn < 4:
                for e in np.unique(nearest):
                    members = parts[nearest == e]
                    book[e] = members.sum(0) // len(members)
        codes.append(nearest)
        errors = errors + apart.min(1)
        books += book.ravel().tolist()
    result = Counter(
        (key, "".join(f"{c[i]:02x}" for c in codes), int(errors[i])) for i, (key, _) in enumerate(order)
    )
    return result, books


@pytest.mark.parametrize("n", [5, 900])
def test_vector_codes_equal_plain_lloyd(spark, n):
    random = np.random.default_rng(n)
    centres = random.normal(0, 0.2, (300, 8))
    vectors = [(i, (centres[random.integers(300)] + random.normal(0, 0.02, 8)).tolist()) for i in range(n)]
    vectors += [(n + i, vectors[1][1]) for i in range(n // 3)] + [(3, vectors[3][1]), (None, vectors[0][1])]
    odd = [None, [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.1] * 4, []]
    made = [(i, v, None if (i or 0) % 5 == 0 else (i or 0) % 5, "c", "e") for i, v in [*vectors, *((10**6 + i, v) for i, v in enumerate(odd))]]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>, label int, code string, error string").repartition(4)
    coded, books = vector_codes.compress_vectors(table)
    expected, expected_books = brute_codes(vectors)
    assert books.ravel().tolist() == expected_books
    assert Counter((r.vec_id, r.code, r.error) for r in coded.collect()) == expected


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label int"
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and "code" in coded.columns
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 6, None)], schema))
    huge, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [1e30] * 4, None), (2, [-1e30] * 4, None)], schema))
    assert [r.error for r in huge.collect()] == [0, 0]


def test_registered_codes_add_up_by_label(spark, sf0001):
    found = vector_codes.vector_codes(spark, sf0001).collect()
    totals = Counter()
    vectors = {r.vec_id: r for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    for r in found:
        totals[vectors[r.vec_id].label] += r.error
    assert all(r.label_error == totals[vectors[r.vec_id].label] for r in found)
    _, books = brute_codes([(r.vec_id, r.embedding) for r in vectors.values()])
    assert {r.codebooks_sha256 for r in found} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}
