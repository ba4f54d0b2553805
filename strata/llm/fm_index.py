"""Word-level removal of repeated passages with compressed full-text indexes.

Passages that may repeat are brought together in shards (see ``passages``). Each shard
gets an FM-index: the Burrows-Wheeler transform of its words in a wavelet matrix of
packed bits. Its texts are then streamed through the index from right to left. A
backward search step adds a word in front, and a step that drops the last word keeps the
match at the length of the window, so every window costs one step. The interval of
a window holds all its places, and with them the first document that has it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import text as tx
from strata.llm.frames import read_documents
from strata.llm.passages import Found, Repeats, drop_windows, repeated_windows

WINDOW_WORDS = 50
GRAM_WORDS = 8


class WaveletMatrix:
    """A sequence of symbols as one packed bit row per binary digit, with rank queries."""

    def __init__(self, symbols: np.ndarray):
        self.width = max(1, int(symbols.max()).bit_length())
        self.rows: list[tuple[np.ndarray, np.ndarray, int]] = []
        for digit in reversed(range(self.width)):
            bits = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(bits) // 64 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.uint32)
            np.cumsum(np.bitwise_count(words)[:-1], out=before[1:])
            self.rows.append((words, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        #: Where the places of each symbol begin in the last order.
        self.begin = np.searchsorted(_reversed_digits(symbols, self.width), _reversed_digits(np.arange(1 << self.width), self.width))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        at = ends
        for digit, (words, before, zeros) in zip(reversed(range(self.width)), self.rows, strict=True):
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & mask).astype(np.int64)
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at - self.begin[symbols]


def _reversed_digits(symbols: np.ndarray, width: int) -> np.ndarray:
    result = np.zeros_like(symbols)
    for digit in range(width):
        result = result << 1 | (symbols >> digit & 1)
    return result


class FMIndex:
    """An index over ``symbols`` (positive; 0 separates texts) for runs of ``window`` symbols."""

    def __init__(self, symbols: np.ndarray, window: int):
        n = len(symbols)
        self.window = window
        rank, reach = symbols, 1
        while 2 * reach < window:
            rank, reach = self._joined(rank, rank, reach), 2 * reach
        shorter, full = self._joined(rank, rank, window - 1 - reach), self._joined(rank, rank, window - reach)
        order = np.lexsort((self._joined(full, symbols, window), full))
        self.order = order
        self.transform = WaveletMatrix(symbols[order - 1])
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.shorter = self._intervals(shorter[order])
        self.full = self._intervals(full[order])

    @staticmethod
    def _joined(first: np.ndarray, second: np.ndarray, shift: int) -> np.ndarray:
        """Order of the runs that begin like ``first`` and go on, ``shift`` places later, like ``second``."""
        moved = np.zeros(len(second), np.int64)
        moved[: len(second) - shift] = second[shift:] + 1
        return np.unique(first.astype(np.int64) * (int(second.max()) + 2) + moved, return_inverse=True)[1]

    @staticmethod
    def _intervals(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, end) of the suffixes that share each one's prefix."""
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        length = np.diff(np.append(first, len(ranked)))
        return np.repeat(first, length), np.repeat(first + length, length)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search step: the intervals with a symbol put in front."""
        ranks = self.transform.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return self.less[symbols] + ranks[: len(low)], self.less[symbols] + ranks[len(low) :]

    def shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of full windows without their last symbol."""
        at = np.minimum(low, len(self.order) - 1)
        found = low < high
        return np.where(found, self.shorter[0][at], 0), np.where(found, self.shorter[1][at], 0)


def window_intervals(index: FMIndex, symbols: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window start, first suffix of its interval) for the last ``counts`` windows before each end.

    All texts advance together, a word a step, from their ends to their beginnings.
    """
    order = np.argsort(-counts, kind="stable")
    ends, counts = ends[order], counts[order]
    low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(index.order))
    starts, found = [], []
    for step in range(1, index.window + int(counts.max(initial=0))):
        if step > index.window:
            active = int(np.count_nonzero(counts > step - index.window))
            low, high = index.shorten(low[:active], high[:active])
        at = ends[: len(low)] - step
        low, high = index.extend(symbols[at], low, high)
        if step >= index.window:
            starts.append(at[low < high])
            found.append(low[low < high])
    return np.concatenate(starts), np.concatenate(found)


def find_first_documents(texts: tx.TextSlice, first_document: np.ndarray, _places: np.ndarray) -> Found:
    """Runs of windows of each passage with the smallest document that holds them."""
    words = texts.words(tx.SPACED_WORD)
    hashes = tx.Rolling(texts.byte_values()).runs(words.start, words.end)
    length = words.counts()
    start = words.bounds[:-1] + np.arange(len(texts))
    symbols = np.zeros(len(hashes) + len(texts), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[start + length] = False
    symbols[inside] = np.unique(hashes, return_inverse=True)[1] + 1
    index = FMIndex(symbols, WINDOW_WORDS)
    windows, suffix = window_intervals(index, symbols, start + length, length - WINDOW_WORDS + 1)
    passage_of = np.repeat(np.arange(len(texts)), length + 1)
    begins = np.unique(index.full[0])
    lowest = np.minimum.reduceat(first_document[passage_of[index.order]], begins)
    value = lowest[np.searchsorted(begins, suffix)]
    order = np.argsort(windows)
    windows, value = windows[order], value[order]
    passage = passage_of[windows]
    fresh = np.append(True, (windows[1:] != windows[:-1] + 1) | (value[1:] != value[:-1]) | (passage[1:] != passage[:-1]))
    first = np.flatnonzero(fresh)
    end = windows[np.append(first[1:], len(windows)) - 1] + 1
    return passage[first], windows[first] - start[passage[first]], end - start[passage[first]], value[first]


RULE = Repeats(window=WINDOW_WORDS, gram=GRAM_WORDS, words=True, search=find_first_documents)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept) of every text without passages seen before.

    A word goes if a run of ``WINDOW_WORDS`` words that covers it also starts in a
    document with a smaller ``doc_id``, so the first document keeps each passage.
    Windows are judged on the input and never cross documents. A null or empty text
    has no words. ``doc_id`` must be unique where it is not null. A row without one keeps its
    whole text and takes nothing from others. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    return drop_windows(docs, repeated_windows(docs, RULE).where("value < doc_id"), RULE)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and digest of the rest, for every document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
