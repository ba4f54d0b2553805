"""Short codes for vectors: each quarter of a vector is replaced by the number of a codebook entry.

Codebooks are learned with Lloyd's algorithm over integer components, so the result is the
same however the work is divided. The parts of the vectors live in partitions by (position,
entry, salt). Each round, a partition adds up the parts that it holds for every entry, the
sums of all partitions make the new entries, and only parts whose nearest entry has changed
move to another partition. The codes are then read off in one pass over the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.frames import add_columns, partitions
from strata.sources.feeds import table_path
from strata.sources.tables import cut_lineage

POSITIONS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Members:
    """Vector parts that live together: row i of each array is one part."""

    position: np.ndarray
    entry: np.ndarray
    salt: np.ndarray
    parts: np.ndarray

    def where(self, chosen: np.ndarray) -> Members:
        return Members(self.position[chosen], self.entry[chosen], self.salt[chosen], self.parts[chosen])

    @staticmethod
    def joined(groups: list[Members], width: int) -> Members:
        none = Members(np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint16), np.zeros((0, width), np.int32))
        groups = [none, *groups]
        return Members(*(np.concatenate([getattr(g, name) for g in groups]) for name in ("position", "entry", "salt", "parts")))


def usable(column: str) -> Column:
    """Whether a vector is there and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(column).isNotNull() & F.forall(column, lambda x: F.coalesce(finite(x), F.lit(False)))


def scaled_parts(column: pa.Array, width: int) -> np.ndarray:
    """Integer components of the vectors of a batch, by (vector, position, component)."""
    values = np.asarray(column.flatten()).astype(np.float64).reshape(-1, POSITIONS, width)
    bound = largest_component(width)
    return np.clip(np.floor(values * SCALE), -bound, bound).astype(np.int32)


def largest_component(width: int) -> int:
    """Up to here, squared distances between parts are exact in double precision."""
    return isqrt((1 << 50) // max(1, width))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of the nearest of ``entries`` to each part; ties go to the lower entry."""
    book = entries.astype(np.float64)
    lengths = (book * book).sum(1)
    found, distance = np.zeros(len(parts), np.uint8), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), _BLOCK_ROWS):
        block = parts[at : at + _BLOCK_ROWS].astype(np.float64)
        apart = lengths - 2 * (block @ book.T)
        best = apart.argmin(1)
        found[at : at + _BLOCK_ROWS] = best
        distance[at : at + _BLOCK_ROWS] = apart[np.arange(len(block)), best] + (block * block).sum(1)
    return found, distance


def _entries_of(members: Members, codebooks: np.ndarray) -> np.ndarray:
    entry = members.entry.copy()
    for position, book in enumerate(codebooks):
        here = members.position == position
        entry[here] = nearest(members.parts[here], book)[0]
    return entry


def _sums(members: Members, shape: tuple[int, int, int]) -> np.ndarray:
    """Number of parts and their sum, for every position and entry."""
    total = np.zeros((shape[0] * shape[1], shape[2] + 1), np.int64)
    key = members.position.astype(np.int64) * shape[1] + members.entry
    order = np.argsort(key, kind="stable")
    present, first = np.unique(key[order], return_index=True)
    if len(present):
        total[present, 0] = np.diff(np.append(first, len(key)))
        total[present, 1:] = np.add.reduceat(members.parts[order].astype(np.int64), first, axis=0)
    return total


def _moving(members: Members, owners: int, salts: int) -> Iterator[tuple[int, Members]]:
    """(owner, members) for each partition that ``members`` belong to."""
    group = (members.position.astype(np.int64) * ENTRIES + members.entry) * salts + members.salt
    owner = group % owners
    order = np.argsort(owner, kind="stable")
    present, first = np.unique(owner[order], return_index=True)
    for number, rows in zip(present.tolist(), np.split(order, first[1:]), strict=False):
        yield number, members.where(rows)


def _settle(moving: RDD, owners: int, width: int) -> RDD:
    """Bring each owner's members together: one ``Members`` in every partition."""
    dealt = moving.partitionBy(owners, lambda owner: owner)
    return dealt.mapPartitions(lambda rows: [Members.joined([members for _, members in rows], width)])


def learn_codebooks(vectors: DataFrame, column: str, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by (position, entry, component) after ``rounds`` of Lloyd's algorithm from ``first``.

    ``vectors`` must hold usable vectors of one length. An entry that may draw very many
    parts is spread over salts, a quarter as many as there are partitions. What reaches the
    driver is one sum per entry. Rounds are kept in memory or on disk until the next one is
    there; a lost partition is computed again from the vectors.
    """
    owners = partitions(vectors)
    salts = max(1, owners // POSITIONS)
    width = first.shape[2]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = scaled_parts(batch.column(0), width)
            yield pa.RecordBatch.from_pydict({"parts": pa.array([parts.tobytes()], pa.binary())})

    def enter(row) -> Iterator[tuple[int, Members]]:
        parts = np.frombuffer(row.parts, np.int32).reshape(-1, width)
        row_number = np.arange(len(parts))
        position = (row_number % POSITIONS).astype(np.uint8)
        members = Members(position, np.zeros(len(parts), np.uint8), (row_number // POSITIONS % salts).astype(np.uint16), parts)
        return _moving(replace(members, entry=_entries_of(members, first)), owners, salts)

    def reassign(members: Members, codebooks: np.ndarray) -> tuple[Members, list[tuple[int, Members]]]:
        entry = _entries_of(members, codebooks)
        moves = entry != members.entry
        return members.where(~moves), list(_moving(replace(members, entry=entry).where(moves), owners, salts))

    codebooks = first
    residents = _settle(vectors.select(column).mapInArrow(blocks, "parts binary").rdd.flatMap(enter), owners, width)
    held: list[RDD] = []
    for turn in range(rounds):
        if turn:
            split = residents.map(lambda members, books=codebooks: reassign(members, books)).persist(StorageLevel.MEMORY_AND_DISK)
            arrived = _settle(split.flatMap(lambda both: both[1]), owners, width)
            residents = split.zip(arrived).map(lambda pair: Members.joined([pair[0][0], pair[1]], width))
            held.append(split)
        residents = residents.persist(StorageLevel.MEMORY_AND_DISK)
        total = residents.map(lambda members: _sums(members, first.shape)).treeReduce(np.add)
        held.append(residents)
        while len(held) > 1:
            held.pop(0).unpersist()
        count = total[:, :1]
        means = np.where(count > 0, total[:, 1:] // np.maximum(count, 1), codebooks.reshape(-1, width))
        codebooks = means.reshape(first.shape)
    for rdd in held:
        rdd.unpersist()
    return codebooks


def encode_vectors(vectors: DataFrame, column: str, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits a part) and ``error``, the squared distance to the coded vector."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = scaled_parts(batch.column(column), width)
            entries, errors = zip(*(nearest(parts[:, p], codebooks[p]) for p in range(POSITIONS)), strict=True)
            digits = np.stack(entries, axis=1)
            codes = pa.array([row.tobytes().hex() for row in digits], pa.string())
            rows = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("code", "error")]
            names = [name for name in batch.schema.names if name not in ("code", "error")]
            yield pa.RecordBatch.from_arrays([*rows, codes, pa.array(sum(errors), pa.int64())], names=[*names, "code", "error"])

    return add_columns(vectors, T.StructType().add("code", "string").add("error", "long"), run)


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, code, error), codebooks) of the usable rows of ``vectors`` (vec_id, embedding, label).

    Left out are vectors that are null, hold null or non-finite components, or differ in
    length from the one with the smallest ``vec_id``, whose length must be a multiple of 4.
    Codebooks start from the ``ENTRIES`` smallest ids, ids that are null last. Repeated rows
    and rows without an id are coded like others. Scaled components are held within
    ``largest_component``, far outside the range of embeddings. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label").where(usable("embedding"))
    start = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).collect()
    length = len(start[0].embedding) if start else POSITIONS
    if length % POSITIONS:
        raise ValueError(f"vectors of {length} components cannot be cut into {POSITIONS} equal parts")
    vectors = vectors.where(F.size("embedding") == length)
    width = length // POSITIONS
    begin = pa.array([row.embedding for row in start if len(row.embedding) == length], pa.list_(pa.float64()))
    codebooks = scaled_parts(begin, width).transpose(1, 0, 2).astype(np.int64)
    if start:
        codebooks = learn_codebooks(vectors, "embedding", codebooks, rounds)
    return encode_vectors(vectors, "embedding", codebooks).drop("embedding"), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the error of its label and a digest of the codebooks."""
    coded, codebooks = compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    coded = cut_lineage(coded)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
