"""Quality rules as a ledger: measure once, keep failure bits, judge by versioned policy.

``measure`` reads every text once. ``ledger`` turns the measurements into one
bit per failed rule. A policy is a set of rules; changing it, or asking what each
rule removes, needs no text, only bitwise work on the stored bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm import text as tx
from strata.llm.abuse_markers import count_marked, learn_markers
from strata.llm.frames import add_columns, read_documents
from strata.sources.feeds import table_path

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
#: English words whose frequent use marks abuse.
INSULTS = (
    "disgusting dumb filthy idiot idiots loser moron morons pathetic scum stupid trash vermin worthless"
).split()

MEASURES = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_letters n_capitals n_insults n_marked"
        ).split()
    ]
)

#: Rule name -> condition under which a document fails it. A rule's place is its bit: append, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "n_words >= 10 AND 2 * n_capitals > n_letters",
    "abuse": "n_insults >= 2 AND 250 * n_insults > n_words",
    "abuse_markers": "n_marked >= 2 AND 100 * n_marked > n_words",
}
BASE_RULES = ("few_words", "repeated_phrases")
#: Policy version -> the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": tuple(r for r in RULES if r not in ("abuse", "abuse_markers")),
    "v2": tuple(r for r in RULES if r != "abuse_markers"),
    "v3": tuple(RULES),
}
CURRENT_POLICY = "v3"
#: For texts without labelled examples; ``n_marked`` is then 0.
NO_MARKERS = np.zeros(0, np.int64)


def _repeat_words(words: tx.Words, hashes: np.ndarray) -> np.ndarray:
    """Which words lie in a 5-word window that its text holds twice or more."""
    first, grams = tx.ngrams(words, hashes, REPEAT_WINDOW)
    keys = tx.row_keys(words.rows()[first], grams)
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return tx.covered(first[again], first[again] + REPEAT_WINDOW, len(hashes))


def _lines(texts: tx.TextSlice, words: tx.Words, rolling: tx.Rolling) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    of_break = np.searchsorted(texts.bounds[1:-1], breaks, "right")
    # A line ends at its line break, a text's last line at the text's end.
    start = np.concatenate([texts.bounds[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(texts)), of_break])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    end = np.append(start[1:] - 1, 0)
    last = np.append(row[1:] != row[:-1], True)
    end[last] = texts.bounds[1:]
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[filled], end[filled], row[filled]
    keys = np.sort(tx.row_keys(row, rolling.runs(start, end)))
    repeats = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(tx.KEY_BITS)
    return np.bincount(row, minlength=len(texts)), np.bincount(repeats.astype(np.int64), minlength=len(texts))


def measure_slice(texts: tx.TextSlice, markers: np.ndarray = NO_MARKERS) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text of a slice."""
    words, data = texts.words(tx.SPACED_WORD), texts.data
    rolling = tx.Rolling(texts.byte_values())
    hashes = rolling.runs(words.start, words.end)
    symbol = np.isin(np.arange(256), list(SYMBOLS))
    characters = tx.per_text(tx.SPACED_WORD[data] & ((data & 0xC0) != 0x80), texts.bounds)
    n_lines, n_dup_lines = _lines(texts, words, rolling)
    capital, small = (data >= 0x41) & (data <= 0x5A), (data >= 0x61) & (data <= 0x7A)
    lowered = texts.lowered()
    plain = lowered.words(tx.PLAIN_WORD)
    insults = pa.array(INSULTS).cast(pa.large_binary())
    _, _, listed = next(tx.slices(insults))
    listed_words = tx.Rolling(listed.byte_values()).runs(listed.bounds[:-1], listed.bounds[1:])
    abusive = np.isin(tx.Rolling(lowered.byte_values()).runs(plain.start, plain.end), listed_words)
    return [
        words.counts(),
        characters,
        tx.per_text(symbol[data], texts.bounds),
        n_dup_lines,
        tx.per_text(_repeat_words(words, hashes), words.bounds),
        n_lines,
        tx.per_text(capital | small, texts.bounds),
        tx.per_text(capital, texts.bounds),
        tx.per_text(abusive, plain.bounds),
        count_marked(texts, markers),
    ]


def measure(docs: DataFrame, text_column: str = "text", markers: np.ndarray = NO_MARKERS) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` for every whole text.

    A null or empty text measures 0 everywhere. Other columns pass through; one
    that has a measure's name is replaced. Repeated rows are measured alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in tx.slices(batch.column(text_column)):
                values = map(pa.array, (v.astype(np.int64) for v in measure_slice(texts, markers)))
                yield tx.with_columns(batch.slice(first, end - first), dict(zip(MEASURES.names, values, strict=True)))

    return add_columns(docs, MEASURES, run)


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def failure_bits() -> Column:
    """One bit per rule of ``RULES``, set where the measurements fail it."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def ledger(docs: DataFrame, text_column: str = "text", markers: np.ndarray = NO_MARKERS) -> DataFrame:
    """Measurements and ``failed_rules``, the bits of every rule that the document fails.

    ``markers`` come from ``abuse_markers.learn_markers``.
    """
    return measure(docs, text_column, markers).withColumn("failed_rules", failure_bits())


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether the policy keeps a row of the ledger."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    ``only_rule`` is what the policy would let back in without that rule. One
    aggregate over the stored bits; an empty ledger gives zeros.
    """
    held = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[policy])))
    bits = {rule: policy_mask((rule,)) for rule in POLICIES[policy]}
    counts = rows.agg(
        *(F.count_if(held.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_any") for rule, bit in bits.items()),
        *(F.count_if(held == bit).alias(f"{rule}_only") for rule, bit in bits.items()),
    )
    return counts.select(
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(r).alias("rule"), F.col(f"{r}_any").alias("failed"), F.col(f"{r}_only").alias("only_rule"))
                    for r in bits
                )
            )
        ).alias("row")
    ).select("row.*")


def markers_for(spark: SparkSession, docs: DataFrame, data_dir: str) -> np.ndarray:
    """Abuse markers learned from those of ``docs`` that the labels table covers."""
    return learn_markers(docs, spark.read.parquet(table_path(data_dir, "labels")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    base = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(BASE_RULES))) != 0
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return ledger(docs, markers=markers_for(spark, docs, data_dir)).select(
        "doc_id",
        *MEASURES.names[:5],
        base.alias("base_failed"),
        passes().alias("kept"),
        "failed_rules",
    )
