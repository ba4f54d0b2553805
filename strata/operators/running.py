"""Running totals per entity over an equi-join of two daily feeds.

``SUM(v) OVER (PARTITION BY entity ORDER BY day)`` evaluated literally puts every
joined row of an entity into one task: a location holding a third of the rows
would sort a third of the data on one core. The total only depends on per-day
sums, so it is computed on those instead:

1. Both sides are dealt out by the join keys, to more tasks the more rows there are. Each
   is reduced there to one row per key: the left side to its row count, the right side to
   the sum and count of its values.
2. The per-key products (left rows x right sum) are the joined rows' contribution,
   so no joined row is materialized to compute a total.
3. The window runs over the contributions, whose number per entity is bounded by that of
   its distinct keys, however often these are reported.
4. The totals are joined back to the rows, which still lie where the join keys put them.

Equal ordering values share one total (a RANGE frame), NULL ordering values come
first, NULL values are skipped, and a total is NULL while every value so far
is NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.spread import tasks_for


def join_with_running_total(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    entity: str,
    value: Column,
    order_of: Callable[[Column], Column] | None,
    order_key: str,
    total_name: str,
) -> DataFrame:
    """The inner join of both sides on ``keys``, with the running total of ``value`` (a column of ``right``).

    ``order_of`` maps the ``order_key`` column to the ordering value (for instance
    day/month/year text to a date); ``None`` orders by the raw column.
    """
    tasks = tasks_for(left, right)
    left, right = left.repartition(tasks, *keys), right.repartition(tasks, *keys)
    right_sums = right.groupBy(*keys).agg(
        F.sum(value).alias("_v_sum"), F.count(value).alias("_v_cnt")
    )
    left_rows = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_left"))
    order_col = F.col(order_key) if order_of is None else order_of(F.col(order_key))
    contrib = left_rows.join(right_sums, keys, "inner").select(
        *keys,
        order_col.alias("_order"),
        (F.col("_n_left") * F.col("_v_sum")).alias("_c_sum"),
        (F.col("_n_left") * F.col("_v_cnt")).alias("_c_cnt"),
    )
    frame = (
        Window.partitionBy(entity)
        .orderBy(F.col("_order").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.when(F.sum("_c_cnt").over(frame) > 0, F.sum("_c_sum").over(frame)).cast("bigint")
    totals = contrib.repartition(tasks, entity).select(*keys, total.alias(total_name))
    return left.join(right, keys, "inner").join(totals.repartition(tasks, *keys), keys, "inner")


def running_sum_window(
    df: DataFrame, partition: str, order: Column, value: Column, name: str
) -> DataFrame:
    """Plain running sum per partition with a RANGE frame, for bounded partitions.

    Use it only where each partition is small by construction (for example one
    row per entity and day); for raw rows use :func:`join_with_running_total`.
    """
    frame = (
        Window.partitionBy(partition)
        .orderBy(order.asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name, F.sum(value).over(frame))
