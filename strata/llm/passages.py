"""Repeated passages: bring equal windows of text together without comparing documents.

A window (so many words, or bytes) belongs to the n-gram in it with the smallest hash,
its anchor. Equal windows have equal anchors, wherever they stand. Consecutive windows
with one anchor make a passage, so a text of n units gives about 2n / window passages.
Equal passages are counted once; the distinct ones are searched in shards, one anchor
never spread over two; and what the search finds goes back to every place of the passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import text as tx
from strata.llm.frames import partitions
from strata.sources.tables import cut_lineage

#: Text of a shard, at which the next anchor starts a new one.
SHARD_BYTES = 1_500_000
SLICE_BYTES = 1 << 20
_PLACE_BITS = np.uint64(28)

#: (first unit, end unit) of the windows found, by passage: arrays of passage, first window, end window, value.
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    ``search`` gets the passages of a shard as a slice, with the smallest document
    and the number of places of each. It returns runs of windows and a value for each.
    """

    window: int
    gram: int
    words: bool
    search: Callable[[tx.TextSlice, np.ndarray, np.ndarray], Found]

    def units(self, texts: tx.TextSlice) -> tuple[tx.Words, np.ndarray]:
        """Spans of the units of a slice, and a 64-bit value for each."""
        values = texts.byte_values()
        if self.words:
            words = texts.words(tx.SPACED_WORD)
            return words, tx.Rolling(values).runs(words.start, words.end)
        at = np.arange(len(values) + 1)
        return tx.Words(at[:-1], at[1:], texts.bounds), values


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return values if reach == width else np.minimum(values[: len(values) - width + reach], values[width - reach :])


def cut_passages(rule: Repeats, units: tx.Words, values: np.ndarray) -> list[np.ndarray]:
    """(row, first unit, units, anchor, content) of the passages of a slice."""
    if len(values) < rule.window:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    rolling = tx.Rolling(values)
    grams = rolling.grams(rule.gram)
    place = np.arange(len(grams), dtype=np.uint64)
    # Of equal hashes the leftmost counts; that too depends on the window's text alone.
    least = sliding_minimum((grams >> _PLACE_BITS << _PLACE_BITS) | place, rule.window - rule.gram + 1)
    anchor = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.zeros(len(anchor), bool)
    for first, end in zip(units.bounds[:-1].tolist(), units.bounds[1:].tolist(), strict=True):
        inside[first : max(first, end - rule.window + 1)] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
    end = np.flatnonzero(last) + rule.window
    row = np.searchsorted(units.bounds, first, "right") - 1
    return [row, first - units.bounds[row], end - first, grams[anchor[first]], rolling.runs(first, end)]


def _passages(docs: DataFrame, rule: Repeats) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in tx.slices(batch.column("text"), SLICE_BYTES):
                row, first, length, anchor, content = cut_passages(rule, *rule.units(texts))
                ids = batch.column("doc_id").slice(at, end - at).take(pa.array(row))
                columns = [ids, first.astype(np.int32), length.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "first", "length", "anchor", "content"])

    return docs.mapInArrow(run, "doc_id long, first int, length int, anchor long, content long")


def _read_passages(docs: DataFrame, rule: Repeats) -> DataFrame:
    """The text of each passage of ``wanted``, an array that lies beside the document's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in tx.slices(batch.column("text"), SLICE_BYTES):
                units, _ = rule.units(texts)
                rows: dict[str, list] = {name: [] for name in ("anchor", "content", "doc", "places", "passage")}
                for row, wanted in enumerate(batch.column("wanted").slice(at, end - at).to_pylist()):
                    for one in wanted:
                        first = units.bounds[row] + one["first"]
                        for name in ("anchor", "content", "doc", "places"):
                            rows[name].append(one[name])
                        rows["passage"].append(texts.data[units.start[first] : units.end[first + one["length"] - 1]].tobytes())
                yield pa.RecordBatch.from_pydict(rows, pa.schema([(n, pa.binary() if n == "passage" else pa.int64()) for n in rows]))

    return docs.select("text", "wanted").mapInArrow(run, "anchor long, content long, doc long, places long, passage binary")


def _search_shards(passages: DataFrame, rule: Repeats) -> DataFrame:
    """(anchor, content, windows) from passages that lie together by anchor."""

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        column = tx.text_column(table["passage"])
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        texts = tx.TextSlice(data, bounds - bounds[0])
        passage, first, end, value = rule.search(texts, table["doc"].to_numpy(), table["places"].to_numpy())
        offsets = np.searchsorted(passage, np.arange(len(table) + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (first, end, value)], ["first", "end", "value"])
        windows = pa.ListArray.from_arrays(pa.array(offsets), runs)
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks(), table["content"].combine_chunks(), windows], names=["anchor", "content", "windows"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not len(batch):
                continue
            anchor = batch.column("anchor").to_numpy()
            length = np.diff(np.frombuffer(batch.column("passage").cast(pa.large_binary()).buffers()[1], np.int64)[: len(batch) + 1])
            total, done = np.cumsum(length), 0
            begins = np.flatnonzero(np.append(not held or held[-1].column("anchor")[-1].as_py() != anchor[0], anchor[1:] != anchor[:-1]))
            for at in begins.tolist():
                if size + total[at] - length[at] - (total[done - 1] if done else 0) >= SHARD_BYTES:
                    if at > done:
                        held.append(batch.slice(done, at - done))
                    yield search(held)
                    held, size, done = [], 0, at
            held.append(batch.slice(done))
            size += int(total[-1] - (total[done - 1] if done else 0))
        if held:
            yield search(held)

    return passages.mapInArrow(run, "anchor long, content long, windows array<struct<first:long,end:long,value:long>>")


def repeated_windows(docs: DataFrame, rule: Repeats) -> DataFrame:
    """(doc_id, value, first, end): runs of windows that the search found, at every place of their passages."""
    places = cut_lineage(_passages(docs, rule))
    # A passage is read where it has an id to be found by. Those in rows without one count as places all the same.
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "first", "length"))
    distinct = places.groupBy("anchor", "content").agg(F.count("*").alias("places"), F.min("doc_id").alias("doc"), F.min(named).alias("at"))
    distinct = distinct.withColumn("met", F.sum("places").over(Window.partitionBy("anchor"))).where("met > 1 AND at IS NOT NULL")
    wanted = distinct.groupBy("at.doc_id").agg(
        F.collect_list(F.struct("anchor", "content", "doc", "places", "at.first", "at.length")).alias("wanted")
    )
    passages = _read_passages(docs.join(wanted, "doc_id"), rule)
    passages = passages.repartition(partitions(docs), "anchor").sortWithinPartitions("anchor")
    found = cut_lineage(_search_shards(passages, rule).where(F.size("windows") > 0))
    runs = places.join(found, ["anchor", "content"]).select("doc_id", F.col("first").alias("at"), F.inline("windows"))
    return runs.select("doc_id", "value", (F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("end")).alias("end"))


def drop_windows(docs: DataFrame, windows: DataFrame, rule: Repeats) -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept) without the units that ``windows`` (doc_id, first, end) cover.

    Kept words are joined by one space, kept bytes follow each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in tx.slices(batch.column("text"), SLICE_BYTES):
                units, _ = rule.units(texts) if rule.words else (tx.Words(None, None, texts.bounds), None)
                n = int(units.bounds[-1])
                column = batch.column("windows").slice(at, end - at)
                count = np.array([len(x) if x.is_valid else 0 for x in column])
                flat = column.flatten()
                start = np.repeat(units.bounds[:-1], count)
                gone = tx.covered(flat.field("first").to_numpy() + start, flat.field("end").to_numpy() + start + rule.window - 1, n)
                spans, _ = tx.runs_of(gone, units.bounds)
                if rule.words:
                    kept = joined_words(texts, units, ~gone)
                else:
                    kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.bounds[:-1], texts.bounds[1:], strict=True)]
                counts = [np.diff(units.bounds), tx.per_text(gone, units.bounds), np.diff(np.searchsorted(spans, units.bounds))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, end - at), *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_units", "n_removed", "n_spans", "kept"],
                )

    gathered = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("windows"))
    return docs.join(gathered, "doc_id", "left").select("doc_id", "text", "windows").mapInArrow(
        run, "doc_id long, n_units long, n_removed long, n_spans long, kept binary"
    )


def joined_words(texts: tx.TextSlice, words: tx.Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each text, one space between two."""
    start, length = words.start[keep], (words.end - words.start)[keep] + 1
    ends = np.cumsum(length)
    data = np.append(texts.data, np.uint8(0x20))[np.repeat(start - (ends - length), length) + np.arange(length.sum())]
    data[ends - 1] = 0x20
    cuts = np.append(0, ends)[np.append(0, np.cumsum(keep))[words.bounds]]
    return [data[a : max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
