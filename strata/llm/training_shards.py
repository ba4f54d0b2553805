"""Training data in its final order: fixed-length sequences in fixed-stride shards.

Texts become token ids laid end to end and cut into sequences. A keyed permutation gives
each sequence its place in the training order without sorting by random numbers or
keeping a table of places: the same key gives the same order, and the place of any
sequence can be computed. A shard is a file of consecutive places, each at a fixed offset,
so a reader goes through it in order and can resume anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe
from strata.llm import text as tx
from strata.llm.frames import partitions, read_documents
from strata.sources.tables import checkpoint_root, cut_lineage, new_run_id

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 1024
ROUNDS = 4
#: Sequences are packed while they are stored and shuffled; shard files hold them as they are.
PACKING, PACKING_LEVEL = "zstd", 3
MANIFEST = "shard long, first_place long, n_sequences long, sequence_bytes long, path string"


def _halves(n: int) -> np.uint64:
    """Bits of half a place, so that all places below ``n`` fit."""
    return np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))


def _shuffle_once(places: np.ndarray, bits: np.uint64, key: int, rounds: range) -> np.ndarray:
    mask = (np.uint64(1) << bits) - np.uint64(1)
    left, right = places >> bits, places & mask
    for turn in rounds:
        secret = np.uint64((key * 0x9E3779B97F4A7C15 + turn + 1) % (1 << 64))
        if rounds.step > 0:
            left, right = right, left ^ (tx.mix(right ^ secret) & mask)
        else:
            left, right = right ^ (tx.mix(left ^ secret) & mask), left
    return left << bits | right


def permute(index: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """The place of each index in a keyed order of ``0 .. n - 1``, or with ``inverse`` the index of each place.

    A Feistel network shuffles a range of a power of four; what falls outside ``n`` is
    shuffled again until it falls inside.
    """
    rounds = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
    bits = _halves(n)
    places = _shuffle_once(index.astype(np.uint64), bits, key, rounds)
    while (outside := places >= n).any():
        places[outside] = _shuffle_once(places[outside], bits, key, rounds)
    return places.astype(np.int64)


def end_id(rank_file: str) -> int:
    """The id after the last token's: it ends a document and fills the last sequence."""
    return max(byte_bpe.read_ranks(rank_file).values()) + 1


def id_type(end: int) -> str:
    """The narrowest fixed-width type for all ids up to ``end``, as numpy names it."""
    return "<u2" if end < 1 << 16 else "<u4"


def cut_sequences(docs: DataFrame, rank_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(task, number, packed): token ids of all texts of each task end to end, cut into sequences.

    Each text ends with ``end_id``; a task's last sequence is filled up with it. Null
    texts are left out, empty ones count as documents.
    """
    end = end_id(rank_file)
    kind = id_type(end)
    size = length * np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own = byte_bpe.codec(rank_file)
        task, number, rest = TaskContext.get().partitionId(), 0, b""
        stop = np.array([end], "<u4").tobytes()
        packing = pa.Codec(PACKING, PACKING_LEVEL)

        def rows(data: bytes) -> pa.RecordBatch:
            parts = [packing.compress(data[i : i + size], asbytes=True) for i in range(0, len(data), size)]
            numbers = np.arange(number, number + len(parts))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(parts), task, np.int32)), pa.array(numbers), pa.array(parts, pa.binary())],
                names=["task", "number", "packed"],
            )

        for batch in batches:
            texts = batch.column("text").drop_null()
            for first, last, _ in tx.slices(texts, byte_bpe.SLICE_BYTES):
                ids = stop.join([*own.encode(texts.slice(first, last - first).to_pylist()), b""])
                data = rest + np.frombuffer(ids, "<u4").astype(kind).tobytes()
                whole = len(data) // size * size
                yield rows(data[:whole])
                number, rest = number + whole // size, data[whole:]
        if rest:
            yield rows(rest + np.full((size - len(rest)) // np.dtype(kind).itemsize, end, kind).tobytes())

    return docs.select("text").mapInArrow(run, "task int, number long, packed binary")


def write_shards(
    docs: DataFrame, key: int, rank_file: str, folder: str, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write all texts in the order of ``key`` as shard files below ``folder``; the result lists the files.

    Place ``p`` lies in shard ``p // per_shard`` at byte ``p % per_shard * sequence_bytes``.
    ``folder`` must be shared by the cluster. An empty table gives no shards. Repeated rows
    are written as often as they occur. The sequences are stored before they are numbered,
    so a repeated task cannot change them. Each attempt of a task writes files of its own,
    and only those of the attempts that count are listed.
    """
    sequences = cut_lineage(cut_sequences(docs, rank_file, length))
    counts = sorted(sequences.groupBy("task").count().collect())  # one row for each input split
    offsets = dict(zip([r.task for r in counts], np.cumsum([0] + [r["count"] for r in counts]).tolist(), strict=False))
    total = sum(r["count"] for r in counts)
    stride = length * np.dtype(id_type(end_id(rank_file))).itemsize
    folder = re.sub("^file:/+", "/", folder.rstrip("/"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.array([offsets[task] for task in batch.column("task").to_pylist()], np.int64)
            places = permute(start + batch.column("number").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(places // per_shard), pa.array(places), batch.column("packed")], names=["shard", "place", "packed"]
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        attempt = TaskContext.get().taskAttemptId()
        row, out = None, None
        for batch in batches:
            for shard, packed in zip(batch.column("shard").to_pylist(), batch.column("packed").to_pylist(), strict=True):
                if row is None or shard != row["shard"]:
                    if out:
                        out.close()
                        yield pa.RecordBatch.from_pylist([row])
                    name = f"shard-{shard:08d}-{attempt}.bin"
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{name}")
                    row = {
                        "shard": shard,
                        "first_place": shard * per_shard,
                        "n_sequences": 0,
                        "sequence_bytes": stride,
                        "path": f"{folder}/{name}",
                    }
                out.write(pa.decompress(packed, stride, PACKING))
                row["n_sequences"] += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([row])

    placed = sequences.mapInArrow(place, "shard long, place long, packed binary")
    return cut_lineage(
        placed.repartitionByRange(partitions(docs), "shard").sortWithinPartitions("place").mapInArrow(write, MANIFEST)
    )


def read_from(shards: DataFrame, place: int) -> DataFrame:
    """(place, tokens) from a place in the training order on, to resume a run there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(shard["path"])
                skipped = max(0, place - shard["first_place"])
                with store.open_input_file(path) as file:
                    file.seek(skipped * shard["sequence_bytes"])
                    for at in range(skipped, shard["n_sequences"]):
                        row = {"place": shard["first_place"] + at, "tokens": file.read(shard["sequence_bytes"])}
                        yield pa.RecordBatch.from_pylist([row])

    return shards.where(F.col("first_place") + F.col("n_sequences") > place).mapInArrow(run, "place long, tokens binary")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard files with every document's tokens in training order."""
    folder = f"{checkpoint_root(spark)}/training-shards/{new_run_id()}"
    return write_shards(read_documents(spark, data_dir), 20_240_229, byte_bpe.default_ranks(), folder)
