"""Exact bottom-up Ward (minimum-variance) clustering as Spark jobs.

The merge height of clusters A and B is ``sqrt(2 nA nB / (nA + nB)) * |cA - cB|``.
Ties go to the pair with the smaller lowest member identity, then the other's.
A cluster is named by its lowest member identity, which is unique, so a merge
never needs a new id: the merged cluster keeps the smaller name.

Plan:

1. **Leaves.** Rows with equal feature vectors merge at height 0 before any
   other merge. They are collapsed by one ``groupBy`` into weighted leaves; their
   zero-height merges (sizes 2..g per group, groups in order of their lowest
   identity) are generated arithmetically.
2. **Rounds.** Ward's criterion is reducible: two clusters that are each other's
   nearest can merge at once, whatever happens elsewhere, and the tree equals the
   greedy one. So tasks look up the clusters nearest to each one, space is divided into
   cells, and one task merges what it can in each: as long as a merge is lower than any with
   a cluster that was not looked up or lies in another cell. Other pairs wait for the next round,
   where the cells lie at other angles. Once few clusters are left, one task finishes
   the tree. Each round is written to the checkpoint folder.
3. **Steps.** Merges are ordered by (height, smaller name, larger name) and
   numbered with a distributed prefix sum. Cuts are labelled from them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.neighbours import SAMPLE_POINTS, Cells
from strata.operators.ordering import prefix_sum
from strata.sources.tables import cut_lineage

ROUND_PLACES = 10
#: Clusters that one task compares with each other to finish the tree.
CELL_CLUSTERS = 4096
#: How many times more a task merges when the clusters near to each one are known.
LISTED_CELLS = 4
#: Near clusters that are looked up for each one at first.
NEAR_CLUSTERS = 24
#: Clusters whose near ones a task looks up at a time.
SEARCH_CLUSTERS = 16384
_BLOCK, _TILE, _TILE_WIDTH = 4096, 256, 4096
log = logging.getLogger(__name__)


@dataclass
class WardResult:
    """Merge table, leaf-to-cluster labels at the requested cuts, and leaves."""

    merges: DataFrame  # step, height, size, keeper_rid, keeper_ts
    labels: DataFrame  # leaf_rid, leaf_ts, k, cluster
    leaves: DataFrame  # leaf_rid, leaf_ts, w, features...
    features: list[str]
    n_rows: int


def leaves_of(points: DataFrame, features: list[str], rid: str, ts: str) -> DataFrame:
    """Weighted leaves: one row per distinct feature vector with its count and lowest identity."""
    lowest = F.min(F.struct(F.col(rid).alias("r"), F.col(ts).alias("t")))
    return points.groupBy(*features).agg(F.count(F.lit(1)).alias("w"), lowest.alias("_k")).select(
        F.col("_k.r").alias("leaf_rid"), F.col("_k.t").alias("leaf_ts"), "w", *features
    )


def _initial_side(clusters: DataFrame, feats: list[str], m: int) -> float:
    row = clusters.agg(*[F.min(f).alias(f"lo{i}") for i, f in enumerate(feats)], *[F.max(f).alias(f"hi{i}") for i, f in enumerate(feats)]).collect()[0]
    spans = [max(1e-9, (row[f"hi{i}"] or 0) - (row[f"lo{i}"] or 0)) for i in range(len(feats))]
    vol = math.prod(spans)
    return max(1e-9, (vol / max(1, m)) ** (1.0 / len(feats)))


def merge_surely(
    rank: np.ndarray, size: np.ndarray, centre: np.ndarray, bound: np.ndarray, lists: list[np.ndarray] | None = None
) -> tuple[np.ndarray, list[tuple[int, int, float, int]]]:
    """Merge clusters as long as their nearest neighbour is certain; returns (left, merges).

    ``lists`` has the clusters near to each one, and no other is nearer to it than its ``bound``.
    Without lists, every cluster is compared with all. A merged cluster has both lists and the
    lower bound, since it is no nearer to any other than the nearer of its parts was.
    Pairs are ordered strictly by (height rounded to ``ROUND_PLACES``, lower rank, higher rank),
    so every cluster has one nearest neighbour, and a chain of these leads to a pair that merges
    or to a cluster that has to wait. What leads to a waiting cluster waits too. ``left`` marks the
    clusters that remain, ``size``, ``centre`` and ``bound`` are updated in place, and merges are
    (kept, gone, height, size).
    """
    left, waits, into = np.ones(len(rank), bool), np.zeros(len(rank), bool), np.arange(len(rank))
    merges: list[tuple[int, int, float, int]] = []

    lengths = np.einsum("ij,ij->i", centre, centre)
    slack = 1e-12 * max(1.0, float(lengths.max(initial=0)))

    def listed(one: int) -> np.ndarray:
        found = lists[one]
        while not np.array_equal(now := into[found], found):
            found = now
        return found[found != one]

    def nearest_few(one: int) -> np.ndarray:
        # A fast form of the squared heights, off by less than the slack, picks those to compare exactly.
        # Merged clusters have infinite length.
        rough = size / (size + size[one]) * (lengths - 2 * (centre @ centre[one]) + lengths[one])
        rough[one] = np.inf
        lowest = max(0.0, rough.min()) + slack
        return np.flatnonzero(rough <= (math.sqrt(lowest) + 2.0 * 10.0**-ROUND_PLACES) ** 2 + slack)

    def nearest(one: int) -> tuple[int, float]:
        near = nearest_few(one) if lists is None else listed(one)
        if not len(near):
            return one, math.inf
        apart = centre[near] - centre[one]
        heights = np.sqrt(2.0 * size[one] * size[near] / (size[near] + size[one]) * np.einsum("ij,ij->i", apart, apart))
        lowest = heights.min()
        close = np.flatnonzero(heights <= lowest + 2.0 * 10.0**-ROUND_PLACES)
        if len(close) > 1:
            rounded = np.round(heights[close], ROUND_PLACES)
            close = close[rounded == rounded.min()]
            close = close[rank[near[close]].argmin() :]
        return int(near[close[0]]), float(heights[close[0]])

    starts, chain = list(range(len(rank))), []
    while len(merges) < len(rank) - 1 and (chain or starts):
        if not chain:
            start = starts.pop()
            if left[start] and not waits[start]:
                chain.append(start)
            continue
        one = chain[-1]
        other, height = nearest(one)
        if waits[other] or height + 10.0 ** (1 - ROUND_PLACES) >= bound[one]:
            waits[chain] = True
            chain = []
        elif len(chain) > 1 and other == chain[-2]:
            del chain[-2:]
            kept, gone = (one, other) if rank[one] < rank[other] else (other, one)
            total = size[kept] + size[gone]
            centre[kept] = (size[kept] * centre[kept] + size[gone] * centre[gone]) / total
            size[kept], lengths[kept] = total, centre[kept] @ centre[kept]
            lengths[gone], left[gone], into[gone] = np.inf, False, kept
            bound[kept] = min(bound[kept], bound[gone])
            if lists is not None:
                lists[kept], lists[gone] = np.unique(np.concatenate([listed(kept), listed(gone)])), lists[gone][:0]
            merges.append((kept, gone, height, int(total)))
            starts.append(kept)
        else:
            chain.append(other)
    return left, merges


class _Nearest:
    """The ``k`` clusters at the lowest merge heights from each of some clusters, among all that are shown.

    Clusters are rows of (place, size, centre).
    """

    def __init__(self, rows: np.ndarray, k: int):
        self.rows, self.k, self.shown = rows, k, 0
        self.place = np.full((len(rows), k), -1.0)
        self.height = np.full((len(rows), k), np.inf)

    def show(self, others: np.ndarray) -> None:
        while len(others):
            # Few at first, as all of them are among the nearest so far.
            count = min(_TILE_WIDTH, max(2 * self.k, self.shown))
            self._compare(others[:count])
            others, self.shown = others[count:], self.shown + count

    def _compare(self, others: np.ndarray) -> None:
        size, centre = others[:, 1], others[:, 2:]
        terms = np.vstack([size * np.einsum("ij,ij->i", centre, centre), size * centre.T, size, np.ones(len(others))]).astype(np.float32)
        furthest = np.einsum("ij,ij->i", centre, centre).max(initial=0)
        for at in range(0, len(self.rows), _TILE):
            part = slice(at, at + _TILE)
            rows, limit = self.rows[part], self.height[part, -1] ** 2 * (1 + 1e-9) + 1e-9
            if np.isinf(limit).any():
                row, column = np.indices((len(rows), len(others))).reshape(2, -1)
            else:
                # Negative where the squared height, times a positive factor, is below the limit. Short
                # numbers are faster; the slack is more than they are off.
                mine = rows[:, 2:]
                lengths = np.einsum("ij,ij->i", mine, mine)
                slack = 1e-5 * (lengths + furthest)
                factors = np.column_stack([np.ones(len(rows)), -2 * mine, lengths - slack - limit / (2 * rows[:, 1]), -limit / 2])
                row, column = np.divmod(np.flatnonzero(factors.astype(np.float32) @ terms < 0), len(others))
            other = rows[row, 0] != others[column, 0]
            row, column = row[other], column[other]
            apart = np.square(rows[row, 2:] - centre[column]).sum(axis=1)
            height = np.sqrt(2 * rows[row, 1] * size[column] / (rows[row, 1] + size[column]) * apart)
            self._keep(at, row, others[column, 0], height)

    def _keep(self, at: int, row: np.ndarray, place: np.ndarray, height: np.ndarray) -> None:
        changed, row = np.unique(row, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(changed)), self.k), row])
        place = np.concatenate([self.place[at + changed].ravel(), place])
        height = np.concatenate([self.height[at + changed].ravel(), height])
        order = np.lexsort((height, row))
        first = np.searchsorted(row[order], np.arange(len(changed)))
        best = order[first[:, None] + np.arange(self.k)]
        self.place[at + changed], self.height[at + changed] = place[best], height[best]


def _with_nearest(clusters: DataFrame, feats: list[str], k: int, tasks: int, cell_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``clusters`` with their ``cell`` and the places and merge heights of the ``k`` nearest others.

    Each task holds a part of the clusters and their nearest so far, while all clusters pass by in blocks.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy().astype(float) for c in ("place", "n", *feats)])
            for at in range(0, len(rows), _BLOCK):
                block = rows[at : at + _BLOCK]
                blocks = [block[block[:, 0] % tasks == task].tobytes() for task in range(tasks)] + [block.tobytes()] * tasks
                columns = [np.tile(np.arange(tasks, dtype=np.int32), 2), np.repeat([False, True], tasks)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(blocks, pa.binary())], names=["part", "passes", "block"])

    def result(found: _Nearest) -> pa.RecordBatch:
        ends = np.arange(0, found.place.size + 1, k, dtype=np.int32)
        columns = [found.rows[:, 0].astype(np.int64), cell_of(found.rows[:, 2:]).astype(np.int32)]
        lists = [pa.ListArray.from_arrays(ends, values.ravel()) for values in (found.place.astype(np.int64), found.height)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], names=["place", "cell", "near", "heights"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, found = None, [], None
        for batch in batches:
            for part, passes, block in zip(*(batch.column(c) for c in ("part", "passes", "block")), strict=True):
                rows = np.frombuffer(block.as_buffer(), float).reshape(-1, len(feats) + 2)
                if part.as_py() != current:
                    if found:
                        yield result(found)
                    current, held, found = part.as_py(), [], None
                if not passes.as_py():
                    held.append(rows.copy())
                    continue
                found = found or _Nearest(np.concatenate(held), k)
                found.show(rows)
        if found:
            yield result(found)

    blocks = clusters.mapInArrow(deal, "part int, passes boolean, block binary")
    # Ranges give every task one part; hashes would leave some with several.
    dealt = blocks.repartitionByRange(tasks, "part").sortWithinPartitions("part", "passes")
    return clusters.join(dealt.mapInArrow(search, "place long, cell int, near array<long>, heights array<double>"), "place")


def _merge_round(clusters: DataFrame, feats: list[str], count: int, k: int, cell_clusters: int, turn: int) -> DataFrame:
    """One round: the clusters that remain, and the merges, which have ``gone_rid``.

    Cells are laid through a sample of the centres, seen from an angle that differs each round.
    Once all clusters fit one task, it finishes the tree.
    """
    finish = count <= cell_clusters
    if finish:
        settled = clusters.withColumn("cell", F.lit(0))
    else:
        angle = np.linalg.qr(np.random.default_rng(turn).normal(size=(len(feats), len(feats))))[0]
        rows = clusters.select(*feats).sample(min(1.0, SAMPLE_POINTS / count), seed=turn).limit(2 * SAMPLE_POINTS).collect()
        sample = np.array([list(row) for row in rows], float).reshape(-1, len(feats)) @ angle
        cells = Cells(sample, max(1, math.ceil(math.log2(count / (LISTED_CELLS * cell_clusters)))) if count > LISTED_CELLS * cell_clusters else 0)
        tasks = max(2 * clusters.sparkSession.sparkContext.defaultParallelism, math.ceil(count / SEARCH_CLUSTERS))
        settled = _with_nearest(clusters, feats, k, tasks, lambda centres: cells.of(centres @ angle))

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        rid, ts, place = (table[c].to_numpy() for c in ("rid", "ts", "place"))
        size = table["n"].to_numpy().astype(float)
        centre = np.stack([table[f].to_numpy() for f in feats], axis=1).astype(float)
        bound, lists = np.full(len(place), np.inf), None
        if not finish:
            near, heights = (table[c].combine_chunks().flatten().to_numpy().reshape(len(place), -1) for c in ("near", "heights"))
            local = np.minimum(np.searchsorted(place, near), len(place) - 1)
            here = place[local] == near
            # Those in other cells count as unseen.
            bound = np.minimum(heights[:, -1], np.where(here, np.inf, heights).min(axis=1))
            lists = [row[known] for row, known in zip(local, here & (heights < bound[:, None]), strict=True)]
        left, merges = merge_surely(np.arange(len(place)), size, centre, bound, lists)
        kept, gone, heights, total = np.array(merges, float).reshape(-1, 4).T
        kept, gone = kept.astype(np.int64), gone.astype(np.int64)
        rows = np.concatenate([np.flatnonzero(left), kept])
        unmerged = np.arange(len(rows)) < left.sum()
        columns = {"rid": rid[rows], "ts": ts[rows], "place": place[rows], "n": np.concatenate([size[left], total])}
        columns |= {f: centre[rows, i] for i, f in enumerate(feats)}
        for name, values in (("gone_rid", rid[gone]), ("gone_ts", ts[gone]), ("height", heights)):
            columns[name] = pa.array(np.concatenate([np.zeros(left.sum(), values.dtype), values]), mask=unmerged)
        return pa.table(columns)

    schema = ", ".join(["rid long", "ts long", "place long", "n double", *(f"`{f}` double" for f in feats)])
    return settled.groupBy("cell").applyInArrow(merge, f"{schema}, gone_rid long, gone_ts long, height double")


def merge_all(clusters: DataFrame, feats: list[str], cell_clusters: int = CELL_CLUSTERS) -> DataFrame:
    """(a_rid, a_ts, b_rid, b_ts, h, size) of every merge of ``clusters`` (rid, ts, n, features): b joins a.

    While few clusters merge, more of those around each one are looked up.
    """
    merges = []
    turn, before, k = 0, math.inf, NEAR_CLUSTERS
    clusters = cut_lineage(prefix_sum(clusters, ["rid", "ts"], None, "place"))
    while True:
        count = clusters.count()
        if count <= 1:
            break
        k = min(2 * k, count) if count > 0.85 * before else k
        state = cut_lineage(_merge_round(clusters, feats, count, k, cell_clusters, turn))
        merges.append(state.where(F.col("gone_rid").isNotNull()))
        clusters = state.where(F.col("gone_rid").isNull()).select("rid", "ts", "place", "n", *feats)
        log.info("ward round %d: %d clusters, %d near ones each", turn, count, k)
        before, turn = count, turn + 1
    found = [
        m.select(
            F.col("rid").alias("a_rid"), F.col("ts").alias("a_ts"), F.col("gone_rid").alias("b_rid"), F.col("gone_ts").alias("b_ts"),
            F.col("height").alias("h"), F.col("n").cast("long").alias("size"),
        )
        for m in merges
    ]
    none = clusters.sparkSession.createDataFrame([], "a_rid long, a_ts long, b_rid long, b_ts long, h double, size long")
    return reduce(DataFrame.unionByName, found, none)


def labels_from_merges(merges: DataFrame, leaves: DataFrame, ks: tuple[int, ...]) -> DataFrame:
    """Cluster of each leaf at each cut, from merges numbered by height (``_idx`` from 0).

    A cut at k undoes the last k - 1 merges. Each merge hands cluster b to cluster a, so
    the merges that all cuts keep make a forest, which pointer doubling flattens; the few
    above it are united on the driver. Clusters are numbered by their lowest member.
    """
    spark = merges.sparkSession
    if not ks:
        return spark.createDataFrame([], "leaf_rid long, leaf_ts long, k int, cluster int")
    kept = merges.count() - (max(ks) - 1)
    up = leaves.select("leaf_rid", "leaf_ts").join(
        merges.where(F.col("_idx") < kept).select(F.col("b_rid").alias("leaf_rid"), F.col("b_ts").alias("leaf_ts"), "a_rid", "a_ts"),
        ["leaf_rid", "leaf_ts"],
        "left",
    )
    up = cut_lineage(up.select("leaf_rid", "leaf_ts", F.coalesce("a_rid", "leaf_rid").alias("rid"), F.coalesce("a_ts", "leaf_ts").alias("ts")))
    while True:
        above = up.select(F.col("leaf_rid").alias("rid"), F.col("leaf_ts").alias("ts"), F.col("rid").alias("to_rid"), F.col("ts").alias("to_ts"))
        moved = cut_lineage(up.join(above, ["rid", "ts"]))
        up = moved.select("leaf_rid", "leaf_ts", F.col("to_rid").alias("rid"), F.col("to_ts").alias("ts"))
        if moved.where((F.col("rid") != F.col("to_rid")) | (F.col("ts") != F.col("to_ts"))).isEmpty():
            break
    roots = sorted((r.rid, r.ts) for r in up.select("rid", "ts").distinct().collect())  # max(ks) clusters
    last = merges.where(F.col("_idx") >= kept).orderBy("_idx").collect()
    rows = []
    for k in ks:
        owner = {root: root for root in roots}
        for m in last[: max(ks) - k]:
            owner = {root: (m.a_rid, m.a_ts) if own == (m.b_rid, m.b_ts) else own for root, own in owner.items()}
        number = {own: i for i, own in enumerate(sorted(set(owner.values())), 1)}
        rows += [(*root, k, number[own]) for root, own in owner.items()]
    return up.join(spark.createDataFrame(rows, "rid long, ts long, k int, cluster int"), ["rid", "ts"]).select(
        "leaf_rid", "leaf_ts", "k", "cluster"
    )


def ward_tree(
    points: DataFrame,
    features: list[str],
    rid: str = "respondent_id",
    ts: str = "ts",
    ks: tuple[int, ...] = (4, 5, 6),
    cell_clusters: int = CELL_CLUSTERS,
) -> WardResult:
    """Exact Ward tree of ``points`` (one row per input row, copies included).

    ``rid``/``ts`` are the two long columns of the row identity (ordering ties);
    ``ks`` are the cuts to label. Returns merges numbered by step and leaf labels.
    """
    feats = list(features)
    leaves = cut_lineage(leaves_of(points, feats, rid, ts))
    return ward_from_leaves(leaves, feats, ks, cell_clusters)


def ward_from_leaves(
    leaves: DataFrame,
    feats: list[str],
    ks: tuple[int, ...] = (4, 5, 6),
    cell_clusters: int = CELL_CLUSTERS,
    zero_merges: bool = True,
) -> WardResult:
    """Ward tree over weighted leaves (leaf_rid, leaf_ts, w, features).

    With ``zero_merges`` each leaf stands for ``w`` identical rows whose
    height-0 merges come first; without, a leaf is a pre-merged group and the
    tree starts at the leaves.
    """
    n_rows = int(leaves.agg(F.sum("w")).collect()[0][0] or 0)
    if n_rows == 0:
        raise ValueError("no input rows")
    n_leaves = leaves.count()
    if zero_merges:
        groups = leaves.where(F.col("w") > 1).select("leaf_rid", "leaf_ts", (F.col("w") - 1).alias("z"), "w")
        zero = prefix_sum(groups, ["leaf_rid", "leaf_ts"], "z", "_off").select(
            "leaf_rid", "leaf_ts", "_off", F.explode(F.sequence(F.lit(2), F.col("w").cast("int"))).alias("size")
        )
        zero_rows = zero.select(
            (F.col("_off") + F.col("size") - 1).alias("step"),
            F.lit(0.0).alias("height"),
            F.col("size").cast("long").alias("size"),
            F.col("leaf_rid").alias("keeper_rid"),
            F.col("leaf_ts").alias("keeper_ts"),
        )
        n_zero = n_rows - n_leaves
    else:
        zero_rows = None
        n_zero = 0

    clusters = leaves.select(
        F.col("leaf_rid").alias("rid"), F.col("leaf_ts").alias("ts"), F.col("w").cast("double").alias("n"), *feats
    )
    merged = merge_all(clusters, feats, cell_clusters).withColumn("_hr", F.round("h", ROUND_PLACES))
    numbered = cut_lineage(prefix_sum(merged, ["_hr", "a_rid", "a_ts", "b_rid", "b_ts"], None, "_idx"))
    leaf_labels = labels_from_merges(numbered, leaves, tuple(k for k in ks if k <= n_leaves))
    merges = numbered.select(
        (F.col("_idx") + F.lit(n_zero) + 1).alias("step"),
        F.col("h").alias("height"),
        F.col("size"),
        F.col("a_rid").alias("keeper_rid"),
        F.col("a_ts").alias("keeper_ts"),
    )
    if zero_rows is not None:
        merges = merges.unionByName(zero_rows)
    return WardResult(cut_lineage(merges), cut_lineage(leaf_labels), leaves, feats, n_rows)


def micro_clusters(points: DataFrame, feats: list[str], rid: str, ts: str, target: int) -> tuple[DataFrame, float]:
    """Reduce rows to at most ``target`` weighted grid-cell centroids in one aggregate.

    Rows are binned into cells of side ``s``; each cell becomes a leaf with its
    count, centroid and lowest identity. ``s`` starts from the data's volume and
    doubles until the number of non-empty cells fits ``target``. Returns the
    leaves and the within-cell sum of squares (the part of the total the
    approximate tree does not see).
    """
    m = points.count()
    s = _initial_side(points, feats, max(1, target))
    lowest = F.min(F.struct(F.col(rid).alias("r"), F.col(ts).alias("t")))
    while True:
        cell = [F.floor(F.col(f) / F.lit(s)).alias(f"_g{i}") for i, f in enumerate(feats)]
        cells = points.select(rid, ts, *feats, *cell).groupBy(*[f"_g{i}" for i in range(len(feats))]).agg(
            F.count(F.lit(1)).alias("w"),
            lowest.alias("_k"),
            *[F.avg(f).alias(f) for f in feats],
            *[F.var_pop(f).alias(f"_v{i}") for i, f in enumerate(feats)],
        )
        cells = cut_lineage(cells)
        if cells.count() <= target or m <= target:
            break
        s *= 2.0
    within = cells.agg(F.sum(sum((F.col(f"_v{i}") for i in range(len(feats))), F.lit(0.0)) * F.col("w"))).collect()[0][0]
    leaves = cells.select(F.col("_k.r").alias("leaf_rid"), F.col("_k.t").alias("leaf_ts"), "w", *feats)
    return leaves, float(within or 0.0)
