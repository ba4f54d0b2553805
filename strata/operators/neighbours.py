"""Exact nearest neighbours of every point, without comparing every pair.

Space is divided into cells by halving planes, laid through a bounded sample. Each
point first looks through its own cell, which bounds how far its neighbours can be. It
then visits only the other cells whose box lies within that distance. Cells decide which
pairs are compared and never what is found, so the sample affects speed alone.

A task holds the points of one cell at a time and streams the visitors of that cell past
them, so a cell that very many points visit needs time but no memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.tables import cut_lineage

#: Points of a cell, as long as the sample is fine enough for that.
CELL_POINTS = 512
#: Points that the planes are laid through, and how many of them a cell holds at least.
SAMPLE_POINTS = 1 << 16
SAMPLE_PER_CELL = 16
_BLOCK = 256

FOUND = "point long, neighbour long, distance double"
VISIT = "cell int, visitor boolean, point long, reach double, at array<double>"


class Cells:
    """Halving planes as a complete binary tree; cell numbers are those of its leaves."""

    def __init__(self, sample: np.ndarray, depth: int):
        inner = (1 << depth) - 1
        self.depth, self.width = depth, sample.shape[1]
        self.axis = np.zeros(inner, np.int64)
        self.plane = np.full(inner, np.inf)
        held = {0: sample}
        for node in range(inner):
            points = held.pop(node)
            left = np.ones(len(points), bool)
            spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
            if spread.max(initial=0) > 0:
                axis = int(spread.argmax())
                values = points[:, axis]
                plane = float(np.median(values))
                if not (values < plane).any():
                    plane = float(values[values > plane].min())
                self.axis[node], self.plane[node] = axis, plane
                left = values < plane
            held[2 * node + 1], held[2 * node + 2] = points[left], points[~left]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            beyond = points[np.arange(len(points)), self.axis[node]] >= self.plane[node]
            node = 2 * node + 1 + beyond
        return node - len(self.axis)

    def regions(self) -> tuple[np.ndarray, np.ndarray]:
        """(low, high) corners of the region of each cell; a region without a plane on some side is open there."""
        width = self.width
        low, high = np.full((2 * len(self.axis) + 1, width), -np.inf), np.full((2 * len(self.axis) + 1, width), np.inf)
        for node, (axis, plane) in enumerate(zip(self.axis.tolist(), self.plane.tolist(), strict=True)):
            for child in (2 * node + 1, 2 * node + 2):
                low[child], high[child] = low[node], high[node]
            high[2 * node + 1, axis] = low[2 * node + 2, axis] = plane
        return low[len(self.axis) :], high[len(self.axis) :]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _visits(cell: np.ndarray, visitor: bool, point: np.ndarray, reach: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    coordinates = pa.ListArray.from_arrays(np.arange(0, at.size + 1, at.shape[1], dtype=np.int32), at.ravel())
    columns = [cell.astype(np.int32), np.full(len(cell), visitor), point, reach]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), coordinates], names=["cell", "visitor", "point", "reach", "at"])


def _squares(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``first`` to every row of ``second``."""
    total = np.zeros((len(first), len(second)))
    for axis in range(first.shape[1]):
        total += np.square(first[:, axis, None] - second[None, :, axis])
    return total


def _search(visits: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` nearest of a cell's points to each of its visitors, as far as they lie nearer than its reach."""

    def compare(ids: np.ndarray, points: np.ndarray, who: np.ndarray, reach: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(who), _BLOCK):
            part = slice(i, i + _BLOCK)
            apart = np.sqrt(_squares(at[part], points))
            apart[(who[part, None] == ids[None, :]) | (apart >= reach[part, None])] = np.inf
            near = np.argpartition(apart, k - 1, axis=1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(apart), 1))
            distance = np.take_along_axis(apart, near, axis=1)
            row, column = np.nonzero(distance < np.inf)
            found = [who[part][row], ids[near[row, column]], distance[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["point", "neighbour", "distance"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, joined = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            cell, point, reach = (batch.column(name).to_numpy() for name in ("cell", "point", "reach"))
            visitor = batch.column("visitor").to_numpy(zero_copy_only=False)
            at = _matrix(batch.column("at"), width)
            cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (visitor[1:] != visitor[:-1])) + 1
            for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)], strict=True):
                if cell[first] != current:
                    current, held, joined = cell[first], [], None
                if not visitor[first]:
                    held.append((point[first:end], at[first:end]))
                elif held:
                    joined = joined or tuple(np.concatenate(column) for column in zip(*held, strict=True))
                    yield from compare(*joined, point[first:end], reach[first:end], at[first:end])

    parts = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return visits.repartition(parts, "cell").sortWithinPartitions("cell", "visitor").mapInArrow(run, FOUND)


def _nearest_of(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("point").orderBy("distance", "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """(point, neighbour, distance, rank): the ``k`` other points nearest to each one that seeks them.

    ``points`` (point, at, seeks) must be a stored table of distinct places ``at``, arrays of
    one length without missing values. ``point`` is unique, and only rows with ``seeks``
    get neighbours. Distances are Euclidean; of equal ones any may come first or be left
    out. A point with fewer than ``k`` others gets all of them.
    """
    total = points.count()
    sample = points.select("at").sample(min(1.0, SAMPLE_POINTS / max(1, total)), seed=1).limit(2 * SAMPLE_POINTS).collect()
    width = points.select(F.coalesce(F.max(F.size("at")), F.lit(0))).first()[0]
    if not width:
        return points.where("false").select("point", F.col("point").alias("neighbour"), F.lit(0.0).alias("distance"), F.lit(1).alias("rank"))
    wanted = min(total / CELL_POINTS, len(sample) / SAMPLE_PER_CELL)
    cells = Cells(np.array([row[0] for row in sample]).reshape(-1, width), max(0, int(np.ceil(np.log2(max(1.0, wanted))))))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch.column("at"), width)
            cell, point, far = cells.of(at), batch.column("point").to_numpy(), np.full(len(at), np.inf)
            seeks = batch.column("seeks").to_numpy(zero_copy_only=False)
            yield _visits(cell, False, point, far, at)
            yield _visits(cell[seeks], True, point[seeks], far[seeks], at[seeks])

    settled = cut_lineage(points.select("point", "at", "seeks").mapInArrow(settle, VISIT))
    residents = settled.where("NOT visitor")
    at_home = cut_lineage(_nearest_of(_search(settled, width, k), k))

    corners = [f(F.col("at")[axis]) for f in (F.min, F.max) for axis in range(width)]
    boxes = np.array([list(row) for row in residents.groupBy("cell").agg(*corners).collect()], float)
    number, low, high = boxes[:, 0].astype(np.int64), boxes[:, 1 : width + 1], boxes[:, width + 1 :]

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch.column("at"), width)
            home, point, reach = (batch.column(name).to_numpy() for name in ("cell", "point", "reach"))
            for i in range(0, len(at), _BLOCK):
                part = slice(i, i + _BLOCK)
                outside = np.maximum(0, np.maximum(low[None] - at[part, None], at[part, None] - high[None]))
                apart = np.zeros(outside.shape[:2])
                for axis in range(width):
                    apart += np.square(outside[:, :, axis])
                row, box = np.nonzero((np.sqrt(apart) < reach[part, None]) & (number[None] != home[part, None]))
                yield _visits(number[box], True, point[part][row], reach[part][row], at[part][row])

    bound = at_home.where(F.col("rank") == k).select("point", F.col("distance").alias("_bound"))
    visitors = settled.where("visitor").join(bound, "point", "left")
    visitors = visitors.select("cell", "visitor", "point", F.coalesce("_bound", "reach").alias("reach"), "at")
    abroad = _search(residents.union(visitors.mapInArrow(travel, VISIT)), width, k)
    return _nearest_of(at_home.drop("rank").union(abroad), k)
