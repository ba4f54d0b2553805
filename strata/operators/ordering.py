"""Global order statistics without a single-partition window.

``prefix_sum`` gives every row the sum of a weight over all rows before it in a
total order. The rows are range-partitioned by the order columns; one pass adds
up each partition's weights (one number per partition reaches the driver), and
a second pass adds each partition's offset to its running sum. Row numbers are
the special case of weight 1.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def prefix_sum(df: DataFrame, order_cols: list[str], weight_col: str | None, name: str) -> DataFrame:
    """Adds ``name`` = sum of the weight over rows strictly before each row.

    The order must be total (break ties in ``order_cols``). With ``weight_col``
    None every row weighs 1, so ``name`` is the 0-based row number.
    """
    spark = df.sparkSession
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    w = F.lit(1).cast("long") if weight_col is None else F.col(weight_col).cast("long")
    base = df.withColumn("_w", w)
    ranged = (
        base.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:

        def totals(batches):
            from pyspark import TaskContext

            pid = TaskContext.get().partitionId()
            s = 0
            for b in batches:
                s += int(b["_w"].sum())
            yield pd.DataFrame({"pid": pd.Series([pid], dtype="int32"), "s": pd.Series([s], dtype="int64")})

        sums = sorted((r.pid, r.s) for r in ranged.select("_w").mapInPandas(totals, "pid int, s long").collect())
        offsets = {}
        run = 0
        for pid, s in sums:
            offsets[pid] = run
            run += s
        offsets_b = spark.sparkContext.broadcast(offsets)
        out_schema = T.StructType(base.schema.fields + [T.StructField(name, T.LongType())])

        def add_offsets(batches):
            from pyspark import TaskContext

            run_local = offsets_b.value.get(TaskContext.get().partitionId(), 0)
            for b in batches:
                cs = b["_w"].cumsum()
                b[name] = (cs - b["_w"] + run_local).astype("int64")
                run_local += int(b["_w"].sum())
                yield b

        result = ranged.mapInPandas(add_offsets, out_schema).drop("_w")
        result = result.persist(StorageLevel.MEMORY_AND_DISK)
        result.count()
    finally:
        ranged.unpersist()
    return result
