"""Helpers shared by the corpus operators: reading tables, adding columns, numbers of partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.feeds import table_path
from strata.sources.tables import cut_lineage


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` with a unique number ``_row`` for each row, stored so that a repeated task cannot change it."""
    return cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))


def add_columns(
    df: DataFrame, schema: T.StructType, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """``df`` through ``function``, which adds the columns of ``schema`` (or replaces columns of those names)."""
    names = {f.name for f in schema}
    kept = [f for f in df.schema if f.name not in names]
    return df.mapInArrow(function, T.StructType([*kept, *schema]))


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
