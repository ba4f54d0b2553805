"""Byte-level removal of repeated strings with difference-cover suffix arrays.

Strings that repeat are brought together in shards (see ``passages``). Each shard's
suffixes are sorted by the difference cover modulo 3: sort the triples at two of
three positions, name them, recurse on the names, sort the remaining suffixes by what
follows them, and merge. A string of full length repeats if the suffix that starts with
it has a neighbour with the same prefix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import text as tx
from strata.llm.frames import read_documents
from strata.llm.passages import Found, Repeats, drop_windows, repeated_windows

MIN_BYTES = 400
GRAM_BYTES = 32


def _pack(columns: list[np.ndarray], bits: list[int]) -> np.ndarray:
    key = columns[0]
    for column, width in zip(columns[1:], bits[1:], strict=True):
        key = key << width | column
    return key


def _rank(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank from 1) of rows of numbers; equal rows have equal ranks."""
    bits = [max(1, int(c.max()).bit_length()) for c in columns]
    if sum(bits) <= 63:
        key = _pack(columns, bits)
        order = np.argsort(key)
        ranked = key[order]
        apart = ranked[1:] != ranked[:-1]
    else:
        order = np.lexsort(columns[::-1])
        apart = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.append(1, 1 + np.cumsum(apart))
    return order, rank


def _merge_count(ranked: list[np.ndarray], rows: list[np.ndarray]) -> np.ndarray:
    """How many of the rows ``ranked`` come before each of ``rows``; both are in order."""
    bits = [max(1, int(max(a.max(initial=0), b.max())).bit_length()) for a, b in zip(ranked, rows, strict=True)]
    if sum(bits) <= 63:
        return np.searchsorted(_pack(ranked, bits), _pack(rows, bits))
    _, rank = _rank([np.concatenate(pair) for pair in zip(ranked, rows, strict=True)])
    return np.searchsorted(rank[: len(ranked[0])], rank[len(ranked[0]) :])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``symbols`` are positive integers."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    text = np.concatenate([symbols, np.zeros(4, np.int64)])
    ones = np.arange(1, n + (n % 3 == 1), 3)  # one past the end where needed, so that names of both kinds meet
    sample = np.concatenate([ones, np.arange(2, n, 3)])
    order, names = _rank([text[sample], text[sample + 1], text[sample + 2]])
    if names.max() < len(sample):
        order = suffix_array(names)
        names = np.empty(len(order), np.int64)
        names[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[_rank([text[rest], rank[rest + 1]])[0]]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = _merge_count([text[one], rank[one + 1]], [text[rest], rank[rest + 1]])
    before += _merge_count([text[two], text[two + 1], rank[two + 2]], [text[rest], text[rest + 1], rank[rest + 2]])
    result = np.full(n, -1)
    result[before + np.arange(len(rest))] = rest
    result[result < 0] = sampled
    return result


def find_repeats(texts: tx.TextSlice, _first: np.ndarray, places: np.ndarray) -> Found:
    """Runs of positions whose next ``MIN_BYTES`` bytes stand in another place too."""
    length = np.diff(texts.bounds)
    start = texts.bounds[:-1] + np.arange(len(texts))  # one separator after each passage
    data = np.ones(len(texts.data) + len(texts), np.int64)
    inside = np.ones(len(data), bool)
    inside[start + length] = False
    data[inside] = texts.data.astype(np.int64) + 2
    order = suffix_array(data)
    prefix = np.zeros(len(data), np.uint64)
    grams = tx.Rolling(tx.mix(data.astype(np.uint64))).grams(MIN_BYTES)
    prefix[: len(grams)] = grams
    same = prefix[order[1:]] == prefix[order[:-1]]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    repeated |= np.repeat(places > 1, length + 1)
    window = np.ones(len(data), bool)
    window[np.repeat(start + length + 1, MIN_BYTES) - 1 - np.tile(np.arange(MIN_BYTES), len(start))] = False
    bounds = np.append(start, len(data))
    first, end = tx.runs_of(repeated & window, bounds)
    passage = np.searchsorted(bounds, first, "right") - 1
    return passage, first - start[passage], end - start[passage], np.ones(len(first), np.int64)


RULE = Repeats(window=MIN_BYTES, gram=GRAM_BYTES, words=False, search=find_repeats)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept) of every text without its repeated strings.

    A byte goes if a string of ``MIN_BYTES`` bytes that covers it also starts anywhere
    else, in the same document or another; every copy goes. Strings are judged on the
    input and never cross documents. A null or empty text has no bytes. ``doc_id`` must be
    unique where it is not null. A row without one keeps its whole text, but counts as a
    place of its strings. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return drop_windows(docs, repeated_windows(docs, RULE), RULE)


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and digest of the rest, for every document."""
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
