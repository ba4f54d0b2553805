"""Table sinks: typed catalog tables, keyed upserts and lineage cuts.

Tables live under the session's warehouse folder (``spark.sql.warehouse.dir``),
the shared location a cluster names for catalog data. Each load writes to a
folder of its own (``<warehouse>/strata/<table>/<run id>``), so dropping and
recreating a table never appends to files left by an earlier run and never has
to delete anything it did not write itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster, as named by ``spark.checkpoint.dir``.

    The setting is read from the session; a missing setting is an error, because a
    machine-local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not root and not sc_dir:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if sc_dir is None:
        spark.sparkContext.setCheckpointDir(root)
    return (root or sc_dir).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint folder and read it back.

    A written table survives the loss of any executor, and reading it back gives a
    plan with no trace of how it was computed. (``Dataset.checkpoint`` keeps the
    origin plan for statistics, so an iterative job that checkpoints every round
    would still plan over its whole history.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/strata-state/{new_run_id()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def table_location(spark: SparkSession, table: str, run_id: str | None = None) -> str:
    return f"{warehouse_root(spark)}/strata/{table}/{run_id or new_run_id()}"


def ddl_of(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def recreate_table(spark: SparkSession, table: str, schema: T.StructType) -> str:
    """DROP TABLE IF EXISTS, then CREATE TABLE with the declared typed columns.

    Returns the new table's location. A rerun creates a fresh, empty table, so a
    following INSERT leaves exactly one copy of the rows.
    """
    location = table_location(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl_of(schema)}) USING parquet LOCATION '{location}'")
    return location


def insert_by_position(df: DataFrame, table: str) -> None:
    """INSERT INTO by column position, casting each value to the target column type."""
    target = df.sparkSession.table(table).schema
    cast = df.select(
        [F.col(src).cast(fld.dataType).alias(fld.name) for src, fld in zip(df.columns, target.fields)]
    )
    cast.write.insertInto(table)


def write_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a fresh catalog table and return a reader of it."""
    spark = df.sparkSession
    recreate_table(spark, table, df.schema)
    df.write.insertInto(table)
    return spark.table(table)


def table_for(name: str, data_dir: str) -> str:
    """Name of the table that holds one input folder's rows, so that folders never mix."""
    return f"{name}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def switch_rows(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` beside the table's files, then point the table to it.

    Readers see the old rows or the new ones; a write that fails changes nothing. Earlier
    versions stay in the run's folder until the table's owner clears them.
    """
    spark = df.sparkSession
    version = f"{table_location(spark, table, table_run_folder(spark, table))}/{new_run_id()}"
    columns = spark.table(table).columns
    df.select(*columns).write.parquet(version)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Make ``df`` the only content of ``table``; readers see the old rows until the new ones are written in full."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table) or spark.table(table).schema.simpleString() != df.schema.simpleString():
        recreate_table(spark, table, df.schema)
    return switch_rows(df, table)


def publish_view(spark: SparkSession, view: str, table: str) -> DataFrame:
    """A catalog view over a stored table. It outlasts the session and follows the table's content."""
    columns = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}")
    return spark.table(view)


def upsert_latest(
    incoming: DataFrame,
    table: str,
    keys: list[str],
    version_col: str,
) -> DataFrame:
    """Merge ``incoming`` into ``table`` keeping, per key, the row with the largest version.

    The merge is a pure function of the multiset of rows ever merged, so replaying
    a batch, in any order or split, leaves the table unchanged. The table keeps its
    old rows until the merged ones are written in full.
    """
    spark = incoming.sparkSession
    cols = incoming.columns
    if not spark.catalog.tableExists(table):
        recreate_table(spark, table, incoming.schema)
        merged = latest_per_key(incoming, keys, version_col)
    else:
        current = spark.table(table).select(*cols)
        merged = latest_per_key(current.unionByName(incoming), keys, version_col)
    return switch_rows(merged, table)


def latest_per_key(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``version_col``.

    ``max_by`` is a partial aggregate, so each task reduces its rows before the
    shuffle and a hot key costs one row per task, not one row per report.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(version_col)).alias("_row"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


def replace_keys(incoming: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Upsert: rows of ``incoming`` replace the table's rows with the same key.

    Replaying the same ``incoming`` leaves the table unchanged, which makes the
    sink idempotent for a streaming micro-batch that is retried.
    """
    spark = incoming.sparkSession
    current = spark.table(table).select(*incoming.columns)
    merged = current.join(incoming.select(*keys).distinct(), keys, "left_anti").unionByName(incoming)
    return switch_rows(merged, table)


def table_run_folder(spark: SparkSession, table: str) -> str:
    """Id of the run that created a table: the folder of its location below the table's own."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()[0][1]
    return location.rstrip("/").rsplit(f"/strata/{table}/", 1)[-1].split("/")[0]
