"""Shards by jump consistent hashing: a key finds its shard without a table of shards.

A key starts in shard 0 and jumps ahead through shards at random points that the key and
its current shard decide. It stays where the next jump would leave the range. A new last
shard therefore changes nothing but the keys whose next jump lands in it: one in n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.frames import partitions, read_documents
from strata.sources.tables import cut_lineage

SHARDS = 8
#: Jumps tried for every key; a key needs about ln(shards), and the few that need more get all there can be.
USUAL_JUMPS = 24
_STEPS = 1 << 31


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of ``key``, a column of any type; null is a key like others."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1
        ahead = F.floor((at["next"] + 1) * F.lit(float(_STEPS)) / draw).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), ahead.alias("next"))).otherwise(at)

    def jumps(at: Column, count: Column) -> Column:
        more = F.aggregate(F.sequence(F.lit(1), count), at, lambda state, _: jump(state))
        return F.when(at["next"] < shards, more).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    rounds = F.array(F.lit(min(shards, USUAL_JUMPS)), F.lit(shards))
    return F.aggregate(rounds, start, jumps)["shard"].cast("int")


def number_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with a ``slot`` in each ``shard``, from 0 without gaps.

    Slots follow the hash of the ``order`` columns, whatever the number of partitions. Each
    shard is divided into blocks, which are ranges of that hash. Rows are numbered in their
    block, and the sizes of the blocks before it are added, so no task holds a shard.
    ``rows`` is read twice and must be a stored table.
    """
    rows = rows.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*order), 32))
    rows = rows.withColumn("_block", F.shiftright(F.col("_hash") * partitions(rows), 32))
    sizes = rows.groupBy("shard", "_block").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_hash", *order))
    placed = rows.withColumn("_place", place).join(starts, ["shard", "_block"])
    return placed.withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_hash", "_block", "_place", "_start")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) of every row of ``docs``.

    ``shard`` follows from ``doc_id`` and the number of shards alone; ``grown_shard`` is the
    shard once one more is added, which is either the same or the new one. ``size`` is the
    UTF-8 length of the text plus 1. A null text has no bytes, like an empty one. Rows without
    an id, and rows that repeat one, share a shard and have a slot each. Other columns are ignored.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_slots(cut_lineage(rows), ["doc_id", "text_crc32", "size"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot and checksum of every document, and its shard after adding one."""
    return shard_documents(read_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
