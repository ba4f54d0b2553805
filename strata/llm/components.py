"""Connected components of an edge table, as Spark jobs of a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of ``edges`` (a, b) can reach.

    Each round hooks every id to the smallest id near it (alternating large and small
    stars), so the rounds grow with the logarithm of the component sizes. A hub's
    edges meet only in partial minima and joins, never in one list. Rounds are
    written to the shared checkpoint folder. Null ids are dropped; an empty table
    gives no rows.
    """
    found = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    found = cut_lineage(found)
    while True:
        both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        small = cut_lineage(small.where("a > b").distinct())
        changed = small.exceptAll(found).limit(1).count() or found.exceptAll(small).limit(1).count()
        found = small
        if not changed:
            return found.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                found.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
