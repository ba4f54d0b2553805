"""Words that mark abuse, learned from labelled documents in any language.

A marker is a word, or a word's beginning, that labelled toxic documents use far more
often than clean ones. Features are hashed into a table of fixed size, so the model is
a short list of numbers, however many words the corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import text as tx

#: About so many labels at most are learned from, chosen by a hash of the document's id.
TRAINING_ROWS = 50_000
#: Word beginnings of these lengths in bytes are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
FEATURE_BITS = 20
#: A marker occurs in this many toxic documents at least ...
MIN_TOXIC = 3
#: ... and its rate among them is this many times its rate among clean ones.
MIN_RATIO = 40

_COPY_WORDS = 5


def _features(texts: tx.TextSlice) -> tuple[tx.Words, np.ndarray, np.ndarray]:
    """Lower-cased words, their hashes, and one row of feature numbers per kind of feature."""
    lowered = texts.lowered()
    words, rolling = lowered.words(tx.PLAIN_WORD), tx.Rolling(lowered.byte_values())
    whole = rolling.runs(words.start, words.end)
    kinds = [whole]
    for length in BEGINNINGS:
        cut = words.start + length
        kinds.append(np.where(cut < words.end, tx.mix(rolling.runs(words.start, np.minimum(cut, words.end))), whole))
    return words, whole, (np.stack(kinds) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def count_marked(texts: tx.TextSlice, markers: np.ndarray) -> np.ndarray:
    """Words of each text that are markers or begin like one."""
    if not len(markers):
        return np.zeros(len(texts), np.int64)
    words, _, features = _features(texts)
    marked = np.zeros(1 << FEATURE_BITS, bool)
    marked[markers] = True
    return tx.per_text(marked[features].any(axis=0), words.bounds)


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the least 5-gram hash of each text, which copies and most near copies share."""
    for batch in batches:
        for at, end, texts in tx.slices(batch.column("text")):
            words, hashes, _ = _features(texts)
            first, grams = tx.ngrams(words, hashes, _COPY_WORDS)
            least = np.full(len(texts), np.iinfo(np.uint64).max)
            np.minimum.at(least, words.rows()[first], grams)
            yield tx.with_columns(batch.slice(at, end - at), {"copy_key": pa.array(least.view(np.int64))})


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, toxic, clean): documents of a task that hold each feature."""
    count = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for at, end, texts in tx.slices(batch.column("text")):
            words, _, features = _features(texts)
            held = np.unique((words.rows() << FEATURE_BITS) | features)
            label = toxic[at:end][held >> FEATURE_BITS]
            for kind in (0, 1):
                count[kind] += np.bincount(held[label == kind] & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)
    some = np.flatnonzero(count.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[1][some]), pa.array(count[0][some])], names=["feature", "toxic", "clean"])


def learn_markers(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Feature numbers of the markers, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Copies of a text count once, so that a text copied many times does not make markers
    of all its words. Null labels are ignored, and a document with several labels is toxic
    if one says so. Without toxic documents there are no markers.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    sample = (
        labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    distinct = labelled.mapInArrow(_copy_keys, "toxic boolean, text string, copy_key long").dropDuplicates(["copy_key", "toxic"]).persist()
    size = distinct.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    rate = lambda kind: (F.sum(kind) + 0.5) / (size[kind] + 1)
    markers = (
        distinct.select("toxic", "text").mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("n"), (rate("toxic") / rate("clean")).alias("ratio"))
        .where((F.col("n") >= MIN_TOXIC) & (F.col("ratio") >= MIN_RATIO))
        .select("feature").toPandas()["feature"].to_numpy(np.int64)
    )
    distinct.unpersist()
    return np.sort(markers)
