"""N-gram Jaccard join: which documents share at least three quarters of their word 5-grams.

1. Every text becomes a set of hashed 5-grams; documents with equal sets are one.
2. Each set sends out a share of its n-grams that two similar sets must both hit
   (a prefix filter). How many sets hold an n-gram gives the global order, rarest first,
   so that passages found in many documents bring few of them together.
3. Sets that meet in an n-gram of their prefixes form candidate groups. The sets of a
   group are compared with each other as rows of a matrix, a tile of pairs at a time.
4. Links become connected components.

The result is exact: no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import text as tx
from strata.llm.components import connected_components
from strata.llm.frames import partitions, read_documents
from strata.sources.tables import cut_lineage

SHINGLE_WORDS = 5
#: Similar sets: at least this many percent of their union is in both.
PERCENT = 75
#: N-grams whose hash is in this share of all hashes are always sent out.
SAMPLE = 0.4
#: N-grams of a group matched in one task; larger groups are dealt out as pairs of blocks.
BLOCK_GRAMS = 2_000_000
#: N-grams that a task gathers before it sends them out; packing needs several times their room.
SEND_GRAMS = 1_000_000
#: N-grams that at least one in this many sets of a group holds are matrix columns; others are counted one by one.
COLUMN_SHARE = 16
#: Pairs of sets that are compared at a time.
TILE_PAIRS = 1 << 22

_SAMPLE_LIMIT = np.uint64(int(SAMPLE * (1 << tx.KEY_BITS)))
_HASH_MASK = np.uint64((1 << tx.KEY_BITS) - 1)


def shingle_sets(texts: tx.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """(grams, bounds): ascending distinct n-gram hashes of each text of a slice."""
    lowered = texts.lowered()
    words = lowered.words(tx.SPACED_WORD)
    hashes = tx.Rolling(lowered.byte_values()).runs(words.start, words.end)
    first, grams = tx.ngrams(words, hashes, SHINGLE_WORDS)
    keys = tx.row_keys(words.rows()[first], grams)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE_WORDS))
    whole = tx.Rolling(hashes).runs(words.bounds[short], words.bounds[short + 1])
    keys = np.unique(np.concatenate([keys, tx.row_keys(short, whole)]))
    rows = keys >> np.uint64(tx.KEY_BITS)
    return keys & _HASH_MASK, np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint64))


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signed 64-bit key per set; equal sets have equal keys."""
    total = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(tx.mix(grams + np.uint64(1)), out=total[1:])
    return tx.mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def may_lack(n: np.ndarray | int) -> np.ndarray | int:
    """N-grams of a set of ``n`` that a similar set can lack at most."""
    return n * (100 - PERCENT) // 100


def describe_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key); the key is null where a text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in tx.slices(batch.column("text")):
                grams, bounds = shingle_sets(texts)
                n = np.diff(bounds)
                keys = pa.array(set_keys(grams, bounds), mask=n == 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(n, pa.int64()), keys],
                    names=["doc_id", "n_shingles", "set_key"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_key long")


def _repeat_ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + count[i] - 1`` of every i, end to end."""
    return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _send_grams(docs: DataFrame, buckets: int) -> DataFrame:
    """The n-grams that each set sends out, packed into one row per bucket and task."""

    def pack(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        values = dict(zip(SENT, map(np.concatenate, zip(*parts, strict=True)), strict=True))
        return _pack(tx.mix(values["grams"]) % np.uint64(buckets), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, texts in tx.slices(batch.column("text")):
                grams, bounds = shingle_sets(texts)
                n = np.diff(bounds)
                keys, which = np.unique(set_keys(grams, bounds), return_index=True)  # copies here need no more room
                keys, which = keys[n[which] > 0], which[n[which] > 0]
                below = np.concatenate([[0], np.cumsum(grams < _SAMPLE_LIMIT)])
                sampled = (below[bounds[1:]] - below[bounds[:-1]])[which]
                sent = np.maximum(sampled, may_lack(n[which]) + 1)
                grams = grams[_repeat_ranges(bounds[which], sent)]
                repeat = lambda values, kind, sent=sent: np.repeat(values.astype(kind), sent)
                parts.append((grams, repeat(keys, np.int64), repeat(n[which], np.uint32), repeat(sampled, np.uint32)))
                held += len(grams)
                if held > SEND_GRAMS:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)

    return docs.select("text").mapInArrow(run, _packed_schema(SENT))


def _unpack(batches: Iterator[pa.RecordBatch], kinds: dict[str, type]) -> list[np.ndarray]:
    """The packed columns of all rows of a task, each as one array."""
    parts: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            parts[name] += [np.frombuffer(x.as_py(), kind) for x in batch.column(name)]
    return [np.concatenate(parts.pop(name)) for name in kinds]


def _pack(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket, with the values of each column as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    parts = lambda values: np.split(values[order], at[1:])[: len(found)]  # without any values, split still gives one part
    packed = [pa.array([x.tobytes() for x in parts(values)], pa.binary()) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *packed], names=["bucket", *columns])


SENT = {"grams": np.uint64, "keys": np.int64, "sizes": np.uint32, "sampled": np.uint32}
SHARED = SENT | {"holders": np.uint32}


def _packed_schema(kinds: dict[str, type]) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in kinds)


def _shared_grams(sent: DataFrame, buckets: int) -> DataFrame:
    """The sent n-grams that several sets hold, with the number of holders, packed by bucket of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, keys, sizes, sampled = _unpack(batches, SENT)
        if not len(grams):
            return
        order = np.lexsort((keys, grams))
        grams, keys = grams[order], keys[order]
        new_gram = np.append(True, grams[1:] != grams[:-1])
        fresh = new_gram | np.append(True, keys[1:] != keys[:-1])  # the same set may come from several tasks
        at = np.flatnonzero(new_gram[fresh])
        count = np.diff(np.append(at, np.count_nonzero(fresh)))
        holders = np.repeat(count, count).astype(np.uint32)
        several = holders > 1
        rows = order[fresh][several]
        values = (grams[fresh][several], keys[fresh][several], sizes[rows], sampled[rows], holders[several])
        yield _pack(values[1] % buckets, dict(zip(SHARED, values, strict=True)))

    return sent.mapInArrow(run, _packed_schema(SHARED))


def _prefixes(shared: DataFrame) -> DataFrame:
    """(gram, set_key) for the shared n-grams in the prefix of each set.

    The order is: sampled n-grams, fewest holders first, then the others by hash. Of
    the first ``may_lack + 1`` of these, a similar set has at least one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, keys, sizes, sampled, holders = _unpack(batches, SHARED)
        late = grams >= _SAMPLE_LIMIT
        order = np.lexsort((grams, np.where(late, 0, holders), late, keys))
        grams, keys, late = grams[order], keys[order], late[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        count = np.diff(np.append(first, len(keys)))
        place = np.arange(len(keys)) - np.repeat(first, count)
        early = np.add.reduceat(~late, first, dtype=np.int64) if len(first) else count
        # N-grams that one set alone holds come first and take up their part of the prefix.
        room = may_lack(sizes[order][first].astype(np.int64)) + 1 - (sampled[order][first] - early)
        chosen = late | (place < np.repeat(room, count))
        yield pa.RecordBatch.from_arrays([pa.array(grams[chosen].view(np.int64)), pa.array(keys[chosen])], names=["gram", "set_key"])

    return shared.mapInArrow(run, "gram long, set_key long")


def link_sets(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set the number of one set that its links lead to, and how many documents it links to.

    ``copies`` are the documents that hold each set; its own do not count. Where ``sides`` are
    not negative, only sets of different sides are compared. The overlap of all pairs is a matrix
    product over the n-grams that many sets hold. Others add to the few pairs that share them,
    and those of a single set to none.
    """
    size = np.array([len(s) for s in sets])
    gram = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), size)
    holders = np.bincount(gram)
    frequent = (holders > 1) & (holders * COLUMN_SHARE >= len(sets))
    column = np.cumsum(frequent) - 1
    held = np.zeros((len(sets), np.count_nonzero(frequent)), bool)
    held[owner[frequent[gram]], column[gram[frequent[gram]]]] = True
    rare = ((holders > 1) & ~frequent)[gram]
    gram, owner = gram[rare], owner[rare]

    across = sides.max(initial=-1) >= 0
    left, right = (np.flatnonzero(sides == side) for side in (0, 1)) if across else (np.arange(len(sets)),) * 2
    place = np.full(len(sets), -1)
    place[right] = np.arange(len(right))
    mine = place[owner] >= 0
    order = np.argsort(gram[mine], kind="stable")
    found, found_at = gram[mine][order], place[owner[mine]][order]

    # Whole numbers below 2^24 are exact in short floats, which are faster.
    kind = np.float32 if max(2 * (100 + PERCENT) * size.max(), copies.sum()) < 1 << 24 else np.float64
    weight, root, links = copies.astype(kind), np.arange(len(sets)), np.zeros(len(sets), np.int64)
    columns = np.column_stack([held[right], np.ones(len(right), bool)]).astype(kind)
    columns[:, -1] = -PERCENT * size[right]
    step = max(1, TILE_PAIRS // max(1, len(right)))
    for at in range(0, len(left), step):
        rows = left[at : at + step]
        # (100 + PERCENT) * overlap - PERCENT * size of the right set
        score = np.column_stack([held[rows] * kind(100 + PERCENT), np.ones(len(rows), kind)]) @ columns.T
        some = slice(*np.searchsorted(owner, [rows[0], rows[-1] + 1]))
        row, wanted = np.searchsorted(rows, owner[some]), gram[some]
        if across:
            own = sides[owner[some]] == 0
            row, wanted = row[own], wanted[own]
        first = np.searchsorted(found, wanted)
        count = np.searchsorted(found, wanted, "right") - first
        part = np.cumsum(count) // TILE_PAIRS
        for cut in np.split(np.arange(len(row)), np.flatnonzero(np.diff(part)) + 1):
            pairs = np.repeat(row[cut], count[cut]) * len(right) + found_at[_repeat_ranges(first[cut], count[cut])]
            np.add.at(score.reshape(-1), pairs, kind(100 + PERCENT))
        if not across:
            score[np.arange(len(rows)), rows] = -np.inf
        linked = score >= PERCENT * size[rows, None].astype(kind)
        for one in np.flatnonzero(linked.any(axis=1)):
            joined = root[right[linked[one]]]
            joined = joined[joined != root[rows[one]]]
            if len(joined):
                root[np.isin(root, joined)] = root[rows[one]]
        linked = linked.astype(kind)
        links[rows] += (linked @ weight[right]).astype(np.int64)
        if across:
            links[right] += (weight[rows] @ linked).astype(np.int64)
    return root, links


def _candidate_groups(prefixes: DataFrame) -> DataFrame:
    """(set_key, group) of the sets that meet in n-grams of their prefixes, directly or through others."""
    lowest = prefixes.groupBy("gram").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).where("a != b")
    edges = prefixes.join(lowest.select("gram", "a"), "gram").select("a", F.col("set_key").alias("b"))
    return connected_components(edges).select(F.col("id").alias("set_key"), F.col("component").alias("group"))


def _with_sets(docs: DataFrame) -> DataFrame:
    """(group, blocks, set_key, copies, grams) from rows with a text.

    Rows whose text does not have the set of ``set_key`` are left out: they only share its document's id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in tx.slices(batch.column("text")):
                grams, bounds = shingle_sets(texts)
                sets = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                some = batch.slice(first, end - first).select(["group", "blocks", "set_key", "copies"])
                own = set_keys(grams, bounds) == some.column("set_key").to_numpy()
                yield tx.with_columns(some, {"grams": pa.array(sets, pa.binary())}).filter(pa.array(own))

    return docs.select("group", "blocks", "set_key", "copies", "text").mapInArrow(
        run, "group long, blocks long, set_key long, copies long, grams binary"
    )


def _match_groups(parts: DataFrame) -> DataFrame:
    """(a, b, n_links): each set of a part with a set of its component and its links within the part.

    Rows of a part must lie together, those of equal sets next to each other.
    """

    def found(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        keys, copies, sides = (np.array(values, np.int64) for values in list(zip(*rows, strict=True))[:3])
        sets = [np.frombuffer(row[3], np.uint64) for row in rows]
        root, links = link_sets(sets, copies, sides)
        some = np.flatnonzero((root != np.arange(len(root))) | (links > 0))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[some]), pa.array(keys[root[some]]), pa.array(links[some])], names=["a", "b", "n_links"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            columns = (batch.column(n).to_pylist() for n in ("part", "set_key", "copies", "side", "grams"))
            for part, *row in zip(*columns, strict=True):
                if part != current:
                    if len(rows) > 1:
                        yield found(rows)
                    current, rows = part, []
                if not rows or rows[-1][0] != row[0]:
                    rows.append(row)
        if len(rows) > 1:
            yield found(rows)

    return parts.select("part", "set_key", "copies", "side", "grams").mapInArrow(run, "a long, b long, n_links long")


def similar_documents(docs: DataFrame, count_links: bool = False) -> DataFrame:
    """(doc_id, n_shingles, component_id) for documents linked by similar n-gram sets.

    Documents link if their sets of lower-cased word 5-grams share at least 75% of
    their union; a text of fewer words is one n-gram. ``component_id`` is the
    smallest ``doc_id`` reachable over links. A null text, or one without words, has
    no n-grams and is a component of its own. Other columns of ``docs`` are ignored. Rows
    without an id count as copies of equal texts, but are not compared with others.

    With ``count_links`` there is also ``n_links``, the number of documents that each one
    links to, copies included.
    """
    docs = docs.select("doc_id", "text")
    described = cut_lineage(describe_sets(docs))
    first = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")
    )
    buckets = 4 * partitions(docs)
    sent = _send_grams(docs, buckets).repartition(partitions(docs), "bucket")
    shared = _shared_grams(sent, buckets).repartition(partitions(docs), "bucket")
    groups = _candidate_groups(cut_lineage(_prefixes(shared)))
    members = first.join(groups, "set_key")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_GRAMS).alias("blocks"))
    members = members.join(blocks, "group").select("doc_id", "set_key", "copies", "group", "blocks")
    # A group that is too large for one task goes out as pairs of blocks.
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    parts = _with_sets(docs.join(members, "doc_id")).select(
        F.explode(pairs).alias("pair"), "group", "set_key", "copies", "grams", block.alias("block")
    )
    # Links within a block are counted where it meets itself.
    side = F.when(F.col("pair.low") == F.col("pair.high"), -1).otherwise((F.col("block") == F.col("pair.high")).cast("int"))
    parts = parts.select(F.xxhash64("group", "pair.low", "pair.high").alias("part"), "set_key", "copies", side.alias("side"), "grams")
    links = _match_groups(parts.repartition(partitions(docs), "part").sortWithinPartitions("part", "set_key"))
    if count_links:
        links = cut_lineage(links)
    linked = connected_components(links.select("a", "b")).withColumnRenamed("id", "set_key")
    lowest = linked.join(first, "set_key").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    linked = linked.join(lowest, "component").select("set_key", "linked_id")
    copies = first.select("set_key", F.col("doc_id").alias("copy_id"), "copies")
    found = described.join(copies, "set_key", "left").join(linked, "set_key", "left")
    columns = ["doc_id", "n_shingles", F.coalesce("linked_id", "copy_id", "doc_id").alias("component_id")]
    if count_links:
        others = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("others"))
        found = found.join(others, "set_key", "left")
        columns.append((F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))).alias("n_links"))
    return found.select(*columns)


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar texts that each document belongs to, and how many documents it links to."""
    return similar_documents(read_documents(spark, data_dir), count_links=True)
