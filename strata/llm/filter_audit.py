"""How text filters interact: what each would remove in every order of application.

Texts are measured in one pass of a byte transducer: a table gives the state after each
byte (inside a word or not), another what a byte means in the state before it. Word spans
that it reports go into a hash table, which compares the bytes of words whose hashes meet,
so distinct words are counted exactly. Which filters a document fails does not depend on
their order, so all orders are worked out from one count per combination of failures.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import text as tx
from strata.llm.frames import read_documents
from strata.sources.feeds import table_path
from strata.sources.tables import cut_lineage

SYMBOLS = b"#$%&*|"
BEGINS, ENDS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16
#: State after each byte: 1 inside a word, 0 between words.
NEXT_STATE = tx.SPACED_WORD.astype(np.uint8)
_LONG_WORD = 64


def _outputs() -> np.ndarray:
    """What each byte reports in either state."""
    table = np.zeros((2, 256), np.uint8)
    table[0, tx.SPACED_WORD] |= BEGINS
    table[1, ~tx.SPACED_WORD] |= ENDS
    table[:, 0x41:0x5B] |= CAPITAL
    table[:, list(SYMBOLS)] |= SYMBOL
    # Every byte but a continuation byte begins a code point.
    table[:, :0x80] |= CODE_POINT
    table[:, 0xC0:] |= CODE_POINT
    return table


OUTPUT = _outputs()

#: Letter of the filter for texts that an earlier document has; those of one text alone are in ``text_filters``.
COPY_FILTER = "E"
MEASURES = ["n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols"]


def text_filters() -> dict[str, Column]:
    """Failure conditions over the measures of a text, by letter."""
    return {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct_words") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_code_points"),
        "D": F.col("n_symbols") > 0,
    }


def transduce(texts: tx.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(output of each byte, word starts, word ends) of one pass over the bytes of a slice."""
    after = NEXT_STATE[texts.data]
    before = np.zeros(len(after), np.uint8)
    before[1:] = after[:-1]
    filled = texts.bounds[1:] > texts.bounds[:-1]
    before[texts.bounds[:-1][filled]] = 0
    output = OUTPUT[before, texts.data]
    last = texts.bounds[1:][filled]
    open_words = last[after[last - 1] == 1]
    ends = np.sort(np.concatenate([np.flatnonzero(output & ENDS), open_words]))
    return output, np.flatnonzero(output & BEGINS), ends


def same_bytes(data: np.ndarray, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether each two runs of bytes of one length are equal."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    same = np.ones(len(first), bool)
    for i in np.flatnonzero(length > _LONG_WORD).tolist():
        same[i] = np.array_equal(data[first[i] : first[i] + length[i]], data[second[i] : second[i] + length[i]])
    open_ = np.flatnonzero(length <= _LONG_WORD)
    for at in range(0, _LONG_WORD, 8):
        open_ = open_[length[open_] > at]
        if not len(open_):
            break
        spare = np.maximum(0, at + 8 - length[open_]).astype(np.uint64) * np.uint64(8)
        differ = (eights[first[open_] + at] ^ eights[second[open_] + at]) << spare
        same[open_[differ != 0]] = False
        open_ = open_[differ == 0]
    return same


def distinct_words(texts: tx.TextSlice, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of distinct words of each text, from an open-addressing table of word spans.

    All words advance together, a slot a round. A slot keeps one word, and only words of
    the same text with the same bytes share it; others try the next slot.
    """
    row = np.searchsorted(texts.bounds, start, "right") - 1
    length = end - start
    keys = tx.mix(tx.Rolling(texts.byte_values()).runs(start, end) + row.astype(np.uint64))
    size = 1 << max(1, (2 * len(start)).bit_length())
    table = np.full(size, -1, np.int64)
    word = np.arange(len(start))
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    while len(word):
        free = table[slot] < 0
        table[slot[free]] = word[free]
        held = table[slot]
        same = held == word
        likely = np.flatnonzero(~same & (row[held] == row[word]) & (length[held] == length[word]))
        a, b = word[likely], held[likely]
        same[likely] = same_bytes(texts.data, start[a], start[b], length[a])
        word, slot = word[~same], (slot[~same] + 1) & (size - 1)
    return np.bincount(row[table[table >= 0]], minlength=len(texts))


def measure_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the measures of their texts instead of ``text``.

    Columns of ``docs`` named like a measure are replaced. A null or empty text measures 0 throughout.
    """
    kept = [f for f in docs.schema if f.name not in {"text", *MEASURES}]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{m} long" for m in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop, texts in tx.slices(batch.column("text")):
                output, start, end = transduce(texts)
                counts = [np.diff(np.searchsorted(start, texts.bounds)), distinct_words(texts, start, end)]
                counts += [tx.per_text((output & kind) > 0, texts.bounds) for kind in (CAPITAL, CODE_POINT, SYMBOL)]
                rows = [batch.column(f.name).slice(at, stop - at) for f in kept]
                yield pa.RecordBatch.from_arrays(
                    [*rows, *(pa.array(c, pa.int64()) for c in counts)], names=[*(f.name for f in kept), *MEASURES]
                )

    return docs.mapInArrow(run, schema)


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, n, good, toxic): documents of each language by the letters of the filters that they fail.

    A text is a copy if a document with a smaller id has the same one. Of each text only
    the first document is looked up, after the rows of every task are reduced to it, so a
    text with very many copies gathers nowhere. A row without an id is no copy and has none;
    rows that repeat an id and its text count as often as they occur, copies or not. A null
    language counts as the empty one. Of labels that repeat an id, the highest values count.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("int").alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("toxic"),
    )
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"), "text"
    )
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in text_filters().items()])
    judged = measure_texts(texts).select("doc_id", "part", "content", failed.alias("fails")).join(marks, "doc_id", "left")
    judged = judged.fillna(0, ["good", "toxic"]).groupBy(*judged.columns).agg(F.count("*").alias("n"))
    judged = cut_lineage(judged)

    named, unnamed = judged.where(F.col("doc_id").isNotNull()), judged.where(F.col("doc_id").isNull())
    first = named.groupBy("content").agg(F.min(F.struct("doc_id", "part", "fails", "good", "toxic", "n")).alias("first"))
    first = first.select("first.*")
    copy = F.concat("fails", F.lit(COPY_FILTER)).alias("fails")
    # Every named row counts as a copy, and the first of each text is then moved to those that are none.
    counts = [
        named.select("part", copy, "good", "toxic", "n"),
        first.select("part", copy, "good", "toxic", -F.col("n")),
        first.select("part", "fails", "good", "toxic", "n"),
        unnamed.select("part", "fails", "good", "toxic", "n"),
    ]
    return reduce(DataFrame.union, counts).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step: what that step keeps and removes, and why.

    ``counts`` is as from ``count_failures``. An order is a string of filter letters.
    ``shapley`` sums what the step's filter removes over all orders: a document that fails k
    filters meets each of them first in one order of k.
    """
    letters = [*text_filters(), COPY_FILTER]
    orders = ["".join(order) for order in permutations(letters)]
    rows = counts.select("*", F.explode(F.lit(orders)).alias("filter_order"))
    rows = rows.select("*", F.explode(F.lit(list(range(1, len(letters) + 1)))).alias("step"))
    now = F.substring("filter_order", F.col("step"), F.lit(1))
    left = F.call_function("translate", "fails", F.substring("filter_order", F.lit(1), F.col("step") - 1), F.lit(""))
    fails, seen = F.contains("fails", now), left == F.col("fails")
    total = lambda where, n: F.coalesce(F.sum(F.when(where, n)), F.lit(0)).cast("long")
    orders_first = F.col("n") * (F.lit(factorial(len(letters))) / F.length("fails")).cast("long")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(seen & ~fails, F.col("n")).alias("kept"),
        total(seen & fails, F.col("n")).alias("removed"),
        total(~seen & fails, F.col("n")).alias("redundant"),
        total(F.col("fails") == now, F.col("n")).alias("unique_fails"),
        total(seen & fails, F.col("good")).alias("good_lost"),
        total(seen & fails, F.col("toxic")).alias("toxic_lost"),
        total(fails, orders_first).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all orders over the documents table, with its labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return audit_orders(count_failures(read_documents(spark, data_dir), labels))
