"""Corpus operators against brute force, on rows that the tests make up (odd ones included)."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import abuse_markers, byte_bpe, decontaminate, disclosure, fm_index, jaccard_join, licence_scan
from strata.llm import pseudo_likelihood, quality_ledger, suffix_array, training_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, long, empty and null texts."""
    random = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é日本", "👩‍👩", "A", "a", "###"]
    words = lambda n: [str(w) for w in random.choice(vocabulary, n)]
    passage, base = words(90), words(400)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one two three", "one two three", "x " * 3000, "z" * 5000]
    for i in range(25):
        copy = list(base)
        for at in random.integers(0, 400, i):
            copy[at] = "changed"
        texts.append(" ".join(copy))
        texts.append(" ".join(words(int(random.integers(1, 200))) + passage[i:] + words(30)))
        texts.append("\n".join([" ".join(words(12)), "same line here", "same line here"]))
    return texts + [" ".join(base), " ".join(base)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names clash with those of results."""
    rows = [(i, t, "n", "s", 1.0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, first string, value double").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def rows_of(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_repeated_passages_leave_later_documents(docs, empty, texts):
    first: dict = {}
    expected = {}
    for doc, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc) < doc:
                gone[i : i + 50] = [True] * 50
        expected[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    found = fm_index.remove_repeated_passages(docs).select("doc_id", "n_units", "n_removed", F.decode("kept", "UTF-8"))
    assert rows_of(found) == expected
    assert any(removed for _, removed, _ in expected.values())
    assert fm_index.remove_repeated_passages(empty).count() == 0


def test_repeated_strings_go_everywhere(docs, empty, texts):
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    expected = {}
    for doc, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected[doc] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    found = suffix_array.remove_repeated_strings(docs)
    assert {k: (*v[:3], bytes(v[3])) for k, v in rows_of(found).items()} == expected
    assert suffix_array.remove_repeated_strings(empty).count() == 0


def test_suffix_array_equals_sorted_suffixes():
    random = np.random.default_rng(1)
    for _ in range(300):
        symbols = random.integers(1, random.integers(3, 6), random.integers(1, 60))
        assert suffix_array.suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())


def test_links_of_thousands_of_similar_sets_take_seconds():
    random = np.random.default_rng(3)
    sets = []
    for _ in range(3000):
        grams = np.arange(150)
        grams[random.integers(0, 150, 30)] = random.integers(150, 2000, 30)
        sets.append(np.unique(grams).astype(np.uint64))
    copies = random.integers(1, 4, len(sets))
    for sides in (np.full(len(sets), -1), random.integers(0, 2, len(sets))):
        start = time.process_time()
        root, links = jaccard_join.link_sets(sets, copies, sides)
        assert time.process_time() - start < 5
        for i in range(0, len(sets), 300):
            shared = np.array([len(np.intersect1d(sets[i], other, assume_unique=True)) for other in sets])
            similar = 100 * shared >= 75 * (len(sets[i]) + np.array(list(map(len, sets))) - shared)
            similar &= (np.arange(len(sets)) != i) & ((sides < 0) | (sides != sides[i]))
            assert links[i] == copies[similar].sum()
            assert (root[similar] == root[i]).all()


def test_similar_documents_are_linked_exactly(docs, empty, texts, monkeypatch):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(lower(text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    expected = {doc: (len(sets[doc]), root[doc]) for doc in sets}
    similar = lambda a, b: a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    counted = {doc: (*row, sum(bool(similar(doc, other)) for other in sets)) for doc, row in expected.items()}
    assert rows_of(jaccard_join.similar_documents(docs)) == expected
    assert rows_of(jaccard_join.similar_documents(docs, count_links=True)) == counted
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 2000)  # the large group in several blocks
    assert rows_of(jaccard_join.similar_documents(docs)) == expected
    assert rows_of(jaccard_join.similar_documents(docs, count_links=True)) == counted
    assert jaccard_join.similar_documents(empty, count_links=True).count() == 0


def test_rows_without_an_id_and_repeated_rows_are_kept_once(spark):
    # The address is made up.
    rows = [(None, "a text of its own without any id"), (2, "write to someone@x.org about it"), (None, "one two three four")]
    rows += [(2, rows[1][1])] * 2 + [(7, "one two three four"), (5, "one two three four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[1], rows[-1]])
    hidden = corpus_pipeline.personal_data(spark, docs, "")
    assert Counter(r.text for r in hidden.collect()) == Counter(t.replace("someone@x.org", "<email>") for _, t in rows)


def test_leaks_equal_window_search(spark, docs, empty, texts):
    long = texts[8].split()
    items = [("b", " ".join(long[:30])), ("a", " ".join(long[20:45]).upper()), ("a", " ".join(long[20:45]).upper()), ("c", "one Two three"), ("d", None), ("e", "")]
    table = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item, text in items:
        words = word.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    expected = {}
    for doc, text in texts.items():
        words, hit, found = word.findall(lower(text or "")), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        expected[doc] = (len(words), len(hit), sorted(found))
    for size in (decontaminate.BLOCK_BYTES, 200):
        leaks = decontaminate.find_leaks(docs, table, block_bytes=size)
        assert rows_of(leaks.select("doc_id", "n_words", decontaminate.leaked_words(), "leaked_items")) == expected
    clean = decontaminate.remove_leaks(docs, table)
    assert clean.columns == docs.columns
    assert decontaminate.find_leaks(clean, table).where("size(leaks) > 0").isEmpty()
    assert decontaminate.find_leaks(empty, table).count() == 0 and decontaminate.find_leaks(docs, table.limit(0)).count() == docs.count()


def test_tokens_equal_the_rank_rules_and_decode(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).select("doc_id", "token_ids", "decoded")
    for doc, (ids, decoded) in rows_of(coded).items():
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(texts[doc] or "")
        assert bytes(decoded) == (texts[doc] or "").encode()
    codec = byte_bpe.codec(ranks)
    for text in (" a", "a ", "x a ", "x\n\n y  z \n q", "é  b", "it's  we'll"):
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == plain.encode_ordinary(text)
    start, end = codec.characters(codec.ids("é👩a"))
    assert start[0] == 0 and end[-1] == 3 and all(start <= end)


def test_ledger_measures_and_policies(docs, empty, texts):
    expected = {}
    for doc, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[doc] = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
    rows = quality_ledger.ledger(docs)
    assert rows_of(rows.select("doc_id", *quality_ledger.MEASURES.names[:5])) == expected
    whole = {r.rule: r for r in quality_ledger.ablation(rows, "v1").collect()}
    without = rows.where(~quality_ledger.passes("v1")).count() - sum(r.only_rule for r in whole.values())
    assert whole["few_words"].failed == sum(e[0] < 10 for e in expected.values()) and without >= 0
    assert quality_ledger.ledger(empty).count() == 0


def test_abuse_markers_find_held_out_toxic_texts_in_any_language(spark):
    # Insults are made-up words; half of the documents are labelled.
    random = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 10 == 0
        words = [f"{'abcdefgh'[random.integers(8)]}wort{random.integers(500)}" for _ in range(40)]
        if toxic:
            words[3:30:9] = [f"grobian{random.choice(['', 'isch', 'en'])}" for _ in range(3)]
        rows.append((i, " ".join(words)))
        labels += [(i, int(toxic))] * (i % 4 < 2)
    rows += [(1000 + i, rows[10][1]) for i in range(30)] + [(2000, None), (2001, ""), (None, "x")]
    labels += [(1000 + i, 1) for i in range(30)] + [(2000, 1), (2001, None), (None, 1), (0, 0), (9999, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    markers = abuse_markers.learn_markers(docs, labels)
    failed = quality_ledger.ledger(docs, markers=markers).where("n_marked >= 2 AND 100 * n_marked > n_words AND doc_id < 1000")
    assert {r.doc_id for r in failed.collect()} == set(range(0, 600, 10))
    assert len(abuse_markers.learn_markers(docs, labels.limit(0))) == len(abuse_markers.learn_markers(docs.limit(0), labels)) == 0


def test_personal_data_and_disclosing_terms(spark):
    # All persons and numbers are made up.
    rows = [(i, f"{w} hello zorro wrote from zorro@x.org about {w}{w} today") for i, w in enumerate(["red", "blue", "green", "black"])]
    rows += [(9, "Zorro was here, hello today"), (10, None), (11, "hello about today wrote from"), (12, "hello wrote from today about")]
    rows += [(13, "4111 1111 1111 1111, 1.2.3.4.5.6.7.8 300.1.1.1 a@b.c_d@e.f +1 (555) 123-4567"), (14, "1" * 5000 + "a" * 20000), (15, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = rows_of(disclosure.sanitise(docs))
    assert hidden[0] == ("red hello <term> wrote from <email> about redred today",)
    assert hidden[9] == ("<term> was here, hello today",)
    assert hidden[13] == ("<card>, <ip>.<ip> 300.1.1.1 <email><email> <phone>",)
    assert hidden[10] == (None,) and hidden[11] == (rows[6][1],) and hidden[14] == (rows[9][1],) and hidden[15] == ("",)
    assert disclosure.sanitise(docs.limit(0)).count() == 0


def test_names_far_from_the_address_or_at_the_ends_of_a_text_are_hidden(spark):
    # All persons and letters are made up.
    body = lambda i: " ".join(f"{chr(97 + i) * 3}{chr(97 + j) * 3}" for j in range(25))
    rows = [(i, f"Millerova writes: {body(i)} jane@x.org {body(i + 5)} Janeta") for i in range(4)]
    rows += [(4 + i, f"Quentin <q@y.org> {body(i + 10)}") for i in range(3)] + [(8, "someone writes"), (9, "nobody writes")]
    # Near copies give no evidence that their words stand for the address.
    rows += [(20 + i, f"change{i} copied {body(15)} sam@z.org {body(16)}") for i in range(5)]
    hidden = rows_of(disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")))
    for i in range(4):
        assert hidden[i][0] == f"<term> writes: {body(i)} <email> {body(i + 5)} <term>"
    assert all(hidden[20 + i][0] == f"change{i} copied {body(15)} <email> {body(16)}" for i in range(5))
    assert all(hidden[4 + i][0] == f"<term> <<email>> {body(i + 10)}" for i in range(3))


def test_licences_are_inherited_from_the_nearest_directory(spark):
    code = "long code " * 20
    rows = [
        ("LICENSE", "Released under the MIT License."),
        ("a/x.c", "int x;"),
        ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/y.c", None),
        ("a/b/z.c", f"Licensed under the Apache License, Version 2.0.\n{code}"),
        (None, "text"),
    ]
    files = spark.createDataFrame(rows, "path string, text string")
    found = {k: v[0] for k, v in rows_of(licence_scan.scan_licences(files)).items()}
    assert found == {"LICENSE": "MIT", "a/x.c": "MIT", "a/b/COPYING": "GPL-3.0", "a/b/c/y.c": "GPL-3.0", "a/b/z.c": "Apache-2.0", None: None}
    assert licence_scan.scan_licences(files.limit(0)).count() == 0


def test_full_licence_texts_license_their_directory_and_single_notices_do_not(spark):
    texts = dict(licence_scan.licence_texts())
    mit = texts["MIT"].replace("(MIT)", "(MIT)\n\nCopyright (c) 2020 Some Person")
    rows = [(f"{name}/about", text) for name, text in texts.items()] + [(f"{name}/src/x.c", "int x;") for name in texts]
    rows += [("m/terms", mit), ("m/x.c", "int x;"), ("n/1", "Released under the MIT License."), ("n/2", "plain words")]
    rows += [("h/x.c", "".join(f"// {line}\n" for line in mit.split("\n")) + "int long_code;\n" * 500), ("h/y.c", "int y;")]
    found = {k: v[0] for k, v in rows_of(licence_scan.scan_licences(spark.createDataFrame(rows, "path string, text string"))).items()}
    for name in texts:
        assert found[f"{name}/about"] == found[f"{name}/src/x.c"] == name
    assert found["m/x.c"] == found["n/1"] == found["h/x.c"] == "MIT"
    assert found["n/2"] is None and found["h/y.c"] is None
    names = ["LICENSE", "a/COPYING.LESSER", "LICENSE-MIT", "Licence.txt", "UNLICENSE", "LICENSE-APACHE-2.0", "license.py", "relicensed", "x/1"]
    matched = spark.createDataFrame([(n,) for n in names], "path string").where(F.col("path").rlike(licence_scan.LICENCE_FILE))
    assert [r.path for r in matched.collect()] == names[:6]


def test_network_predicts_held_out_texts_better_than_frequencies(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held = docs.where("doc_id % 5 = 0")
    network = pseudo_likelihood.train(docs.where("doc_id % 5 != 0"), rounds=6)
    mean = lambda parameters: pseudo_likelihood.score(held, parameters).agg(F.sum("log_likelihood") / F.sum("n_words")).first()[0]
    assert mean(network) > mean(pseudo_likelihood.WindowNetwork.fresh().parameters) + 0.1
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a a"), (4, "a a")], "doc_id long, text string")
    scores = rows_of(pseudo_likelihood.score(odd, network))
    assert scores[1] == scores[2] == (0, 0.0, None) and scores[3] == scores[4] and scores[3][1] < 0


def test_every_word_is_learned_from_and_words_of_a_class_differ(spark):
    assert sorted(np.concatenate([pseudo_likelihood.masked(np.arange(37), turn, 3) for turn in range(3)])) == list(range(37))
    words: dict[int, str] = {}
    for i in range(1000):
        data = np.frombuffer(f"w{i}".encode(), np.uint8)
        _, classes, place = pseudo_likelihood.word_classes(pseudo_likelihood.tx.TextSlice(data, np.array([0, len(data)])))
        if (kind := int(classes[place][0])) in words:
            break
        words[kind] = f"w{i}"
    rows = [(j, words[kind]) for j in range(4)] + [(4, f"w{i}")]
    scores = rows_of(pseudo_likelihood.score(spark.createDataFrame(rows, "doc_id long, text string"), pseudo_likelihood.WindowNetwork.fresh().parameters))
    assert scores[0][1] - scores[4][1] == pytest.approx(np.log(4))


def test_training_order_is_a_keyed_permutation_of_whole_texts(docs, empty, texts, tmp_path):
    for n in (1, 2, 5, 100, 1025):
        places = training_shards.permute(np.arange(n), n, 7)
        assert sorted(places.tolist()) == list(range(n))
        assert (training_shards.permute(places, n, 7, inverse=True) == np.arange(n)).all()
    ranks = byte_bpe.default_ranks()
    end = training_shards.end_id(ranks)
    kind = np.dtype(training_shards.id_type(end))
    shards = training_shards.write_shards(docs, 3, ranks, str(tmp_path / "shards"), length=64, per_shard=10)
    listed = shards.collect()
    assert all(os.path.getsize(r.path) == 64 * kind.itemsize * r.n_sequences and r.first_place == 10 * r.shard for r in listed)
    order = rows_of(training_shards.read_from(shards, 0))
    assert sorted(order) == list(range(len(order)))
    assert rows_of(training_shards.read_from(shards, 17)) == {p: row for p, row in order.items() if p >= 17}
    # Back in their first order, the sequences hold each text once, as token ids.
    index = training_shards.permute(np.arange(len(order)), len(order), 3, inverse=True)
    ids = np.frombuffer(b"".join(bytes(order[p][0]) for p in np.argsort(index)), kind)
    own = byte_bpe.codec(ranks)
    found = Counter(own.decode(part[part != end]) for part in np.split(ids, np.flatnonzero(ids == end) + 1))
    written = Counter(t.encode() for t in texts.values() if t is not None)
    assert found.keys() == written.keys() and all(found[t] == n for t, n in written.items() if t) and found[b""] >= written[b""]
    assert training_shards.write_shards(empty, 3, ranks, str(tmp_path / "none")).count() == 0


def test_ngrams_go_out_before_a_task_gathers_many(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SEND_GRAMS", 20)
    docs = spark.createDataFrame([(" ".join(f"w{i}x{j}" for j in range(60)),) for i in range(40)], "text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        packed = jaccard_join._send_grams(docs, 1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(packed) == 4
