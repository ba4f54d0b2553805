"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of every item. Document words walk it, and
the length of the longest run that ends at each word is known at once, so windows
shared with an item are found in one pass over the text. Only stretches made of
item vocabulary are walked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text as tx
from strata.llm.frames import add_columns, read_documents
from strata.sources.feeds import table_path

WINDOW = 10
#: Item text sent to the executors at once. More items go in further passes.
BLOCK_BYTES = 1 << 20
#: Share of hit words above which a document goes as a whole.
COVERAGE_LIMIT = 0.5

LEAKS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "leaks",
            T.ArrayType(
                T.StructType([T.StructField(name, T.LongType()) for name in ("word", "word_end", "byte", "byte_end")])
            ),
        ),
        T.StructField("leaked_items", T.ArrayType(T.StringType())),
    ]
)


def word_hashes(texts: tx.TextSlice) -> tuple[tx.Words, np.ndarray]:
    """Lower-cased words of letters, digits and characters beyond ASCII, with their hashes."""
    lowered = texts.lowered()
    words = lowered.words(tx.PLAIN_WORD)
    return words, tx.Rolling(lowered.byte_values()).runs(words.start, words.end)


class SuffixAutomaton:
    """All runs of words of a set of items; states are numbered from the root, 0."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items that hold the run of ``window`` words of a state, and whole shorter items that end in it.
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, set[tuple[int, str]]] = {}
        for item, words in items:
            at = 0
            for i, word in enumerate(words):
                at = self.next[at][word]
                if i + 1 >= window:
                    self.holders.setdefault(self.suffix(at, window), set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(self.suffix(at, len(words)), set()).add((len(words), item))

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, source: int, word: int) -> int:
        """The state for ``source`` and ``word`` whose longest run is exactly one word longer."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        twin = self._copy(target, self.length[source] + 1)
        self.link[target] = twin
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = twin
            source = self.link[source]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new = len(self.length) - 1
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a state's runs."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    @cached_property
    def shortest(self) -> int:
        """Words of the shortest run that counts as a leak."""
        return min([self.window, *(n for found in self.short.values() for n, _ in found)])

    def walk(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """(start, end) of the leaked runs among ``words``, and the items that they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= self.window:
                spans.append((i - self.window, i))
                items |= self.holders[self.suffix(state, self.window)]
            if self.short:
                up = state
                while up > 0:
                    for n, item in self.short.get(up, ()):
                        if n <= matched:
                            spans.append((i - n, i))
                            items.add(item)
                    up = self.link[up]
        return spans, items


class LeakFinder:
    """An automaton with the vocabulary that maps word hashes to its symbols."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int = WINDOW):
        items: list[tuple[str, list[int]]] = []
        hashed: list[np.ndarray] = []
        for first, end, part in tx.slices(pa.array(texts, pa.string())):
            words, hashes = word_hashes(part)
            hashed += [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        self.vocabulary = np.unique(np.concatenate([*hashed, np.zeros(0, np.uint64)]))
        for item, hashes in zip(item_ids, hashed, strict=True):
            items.append((item, np.searchsorted(self.vocabulary, hashes).tolist()))
        self.automaton = SuffixAutomaton(items, window)

    def find(self, texts: tx.TextSlice) -> tuple[tx.Words, dict[int, set[str]], np.ndarray]:
        """Words of the texts, leaked items by text, and a mark for each leaked word."""
        words, hashes = word_hashes(texts)
        hit = np.zeros(len(hashes), bool)
        items: dict[int, set[str]] = {}
        if not len(self.vocabulary):
            return words, items, hit
        symbol = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[symbol] == hashes
        start, end = tx.runs_of(known, words.bounds)
        long = end - start >= self.automaton.shortest
        start, end = start[long], end[long]
        rows = np.searchsorted(words.bounds, start, "right") - 1
        for first, last, row in zip(start.tolist(), end.tolist(), rows.tolist(), strict=True):
            spans, found = self.automaton.walk(symbol[first:last].tolist())
            for a, b in spans:
                hit[first + a : first + b] = True
            if found:
                items.setdefault(row, set()).update(found)
        return words, items, hit


def _add_leaks(docs: DataFrame, finder: LeakFinder, text_column: str) -> DataFrame:
    """Fill the columns of ``LEAKS``, joined with what an earlier pass has put there."""
    shared = docs.sparkSession.sparkContext.broadcast(finder)
    earlier = "leaks" in docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at, stop, texts in tx.slices(whole.column(text_column)):
                batch = whole.slice(at, stop - at)
                words, items, hit = shared.value.find(texts)
                if earlier:
                    for row, spans in enumerate(batch.column("leaks").to_pylist()):
                        for span in spans:
                            hit[words.bounds[row] + span["word"] : words.bounds[row] + span["word_end"]] = True
                    for row, found in enumerate(batch.column("leaked_items").to_pylist()):
                        items.setdefault(row, set()).update(found)
                start, end = tx.runs_of(hit, words.bounds)
                row = np.searchsorted(words.bounds, start, "right") - 1
                offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                values = [
                    start - words.bounds[row],
                    end - words.bounds[row],
                    words.start[start] - texts.bounds[row],
                    words.end[end - 1] - texts.bounds[row],
                ]
                spans = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], LEAKS["leaks"].dataType.elementType.names)
                yield tx.with_columns(
                    batch,
                    {
                        "n_words": pa.array(words.counts(), pa.int64()),
                        "leaks": pa.ListArray.from_arrays(pa.array(offsets), spans),
                        "leaked_items": pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
                    },
                )

    return add_columns(docs, LEAKS, run)


def find_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with their word count, the leaked stretches of their text and the items that leaked.

    ``items`` has ``item_id`` and ``text``. A stretch leaks if it is covered by runs
    of ``WINDOW`` words that an item holds too, or by a whole item of fewer words.
    Items are sent out in blocks of bounded size, one pass over the documents each.
    Null or empty texts have no words and no leaks; items without words match
    nothing, and repeated items count once. Columns of ``docs`` named as in
    ``LEAKS`` are replaced.
    """
    docs = docs.drop(*LEAKS.names)
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        docs = _add_leaks(docs, LeakFinder([r.item_id or "" for r in part], [r.text for r in part]), text_column)
    return docs


def leaked_words() -> Column:
    """Number of leaked words of a row of ``find_leaks``."""
    return F.aggregate("leaks", F.lit(0).cast("long"), lambda n, span: n + span.word_end - span.word)


def remove_leaks(docs: DataFrame, items: DataFrame, limit: float = COVERAGE_LIMIT) -> DataFrame:
    """``docs`` without leaked stretches, and without documents leaked beyond ``limit`` of their words.

    Documents that share nothing with the items stay exactly as they are.
    """
    data = F.encode("text", "UTF-8")
    end = F.octet_length("text").cast("long")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("leaks.byte_end"))
    ends = F.concat(F.col("leaks.byte"), F.array(end))
    kept = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda x: F.decode(F.substring(data, (x.a + 1).cast("int"), (x.b - x.a).cast("int")), "UTF-8"),
    )
    return (
        find_leaks(docs, items)
        .where(leaked_words() <= limit * F.col("n_words"))
        .withColumn("text", F.when(F.size("leaks") == 0, F.col("text")).otherwise(F.array_join(kept, "")))
        .select(docs.columns)
    )


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words shared with benchmark items, and those items, for every document."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_leaks(read_documents(spark, data_dir).select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        leaked_words().alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
    )
