"""Vectorised word, line and n-gram hashing of Arrow text columns.

Each function works on a *slice*: the texts of at most 2,048 rows (about 1 MB)
laid end to end as UTF-8 bytes. Words, lines and n-grams become 64-bit hashes
from prefix sums, so the cost is a few nanoseconds a byte and no Python object is
made per word. Texts are never cut: a text longer than a slice is a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_ROWS = 2048
SLICE_BYTES = 1 << 20
#: Bits of a hash that remain beside the row number in a sort key.
KEY_BITS = 53

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that end at ASCII white space.
SPACED_WORD = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of letters and digits; every character beyond ASCII counts as a letter.
PLAIN_WORD = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    up, down = _powers_up_to(max(1 << 20, 1 << (n - 1).bit_length()))
    return up[:n], down[:n]


class Rolling:
    """Hashes of arbitrary runs of one array of 64-bit values, from a prefix sum."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(len(values) + 1)
        self._sum = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sum[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair; equal runs have equal hashes."""
        return mix((self._sum[end] - self._sum[start]) * self._down[start])

    def grams(self, n: int) -> np.ndarray:
        """Hash of every run of ``n`` values."""
        return mix((self._sum[n:] - self._sum[:-n]) * self._down[: len(self._sum) - n])


class TextSlice:
    """Texts of some rows as one byte array; ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def lowered(self) -> TextSlice:
        """The same texts with A-Z as a-z."""
        return TextSlice(_LOWER[self.data], self.bounds)

    def byte_values(self) -> np.ndarray:
        return _BYTE_VALUE[self.data]

    def words(self, word_bytes: np.ndarray) -> Words:
        """Maximal runs of ``word_bytes``; none crosses from one text into the next."""
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = word_bytes[self.data]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        first, last = inside[:-1].copy(), inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        last &= ~inside[1:]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(start, end, np.searchsorted(start, self.bounds))


class Words:
    """Word spans in bytes; words ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    def __init__(self, start: np.ndarray, end: np.ndarray, bounds: np.ndarray):
        self.start, self.end, self.bounds = start, end, bounds

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as large_binary, null as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, TextSlice]]:
    """(first row, end row, texts) over a text column, in order."""
    column = text_column(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        end = min(max(end, at + 1), at + SLICE_ROWS, len(column))
        yield at, end, TextSlice(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of ``n`` words of one text."""
    starts = np.arange(len(hashes) + 1)[: max(0, len(hashes) - n + 1)]
    text_end = np.repeat(words.bounds[1:], words.counts())[: len(starts)]
    starts = starts[starts + n <= text_end]
    return starts, Rolling(hashes).runs(starts, starts + n)


def row_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sort keys that hold the row in the slice above 53 bits of the hash."""
    return (rows.astype(np.uint64) << np.uint64(KEY_BITS)) | (hashes >> np.uint64(64 - KEY_BITS))


def covered(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the runs ``first:end``."""
    change = np.bincount(first, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def runs_of(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of maximal true runs of ``mask`` that do not cross ``bounds``."""
    if not len(mask):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = bounds[(bounds > 0) & (bounds < len(mask))]
    first, last = mask.copy(), mask.copy()
    first[1:] &= ~mask[:-1]
    last[:-1] &= ~mask[1:]
    first[edges] = mask[edges]
    last[edges - 1] = mask[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_text(mask_or_values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two ``bounds``."""
    total = np.zeros(len(mask_or_values) + 1, np.int64)
    np.cumsum(mask_or_values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with ``columns`` added; columns of those names are replaced."""
    kept = [i for i, name in enumerate(batch.schema.names) if name not in columns]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + list(columns.values()),
        names=[batch.schema.names[i] for i in kept] + list(columns),
    )
