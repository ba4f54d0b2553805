"""Every version of each daily case report, with the time during which it was the valid one.

Reports are corrected after the fact. The history keeps what was known when, so that a
figure published earlier can be explained and the panel read as it stood at any moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.panel import JOIN_KEYS
from strata.sources import feeds
from strata.sources.tables import publish_table, table_for


def versions_of(reports: DataFrame) -> DataFrame:
    """One row per version of each location and date text, valid until the next version was reported.

    Copies of a version are dropped before they cross the network.
    """
    others = [c for c in reports.columns if c not in (*JOIN_KEYS, "reported_at")]
    versions = reports.groupBy(*JOIN_KEYS, "reported_at").agg(F.max(F.struct(*others)).alias("kept"))
    in_order = Window.partitionBy(*JOIN_KEYS).orderBy("reported_at")
    columns = [F.col(f"kept.{c}") if c in others else F.col(c) for c in reports.columns if c != "reported_at"]
    return versions.select(
        *columns,
        F.col("reported_at").alias("valid_from"),
        F.lead("reported_at").over(in_order).alias("valid_to"),
        F.row_number().over(in_order).alias("version"),
    )


def add_reports(reports: DataFrame, table: str) -> DataFrame:
    """Add a batch of reports to the history in ``table``, late versions between those already there.

    The history depends only on which reports were ever added: batches may come in any order,
    overlap or be repeated. Readers see the old history until the new one is written in full.
    """
    spark = reports.sparkSession
    if spark.catalog.tableExists(table):
        stored = spark.table(table).withColumnRenamed("valid_from", "reported_at")
        reports = stored.select(*reports.columns).unionByName(reports)
    return publish_table(versions_of(reports), table)


def as_of(history: DataFrame, time: datetime) -> DataFrame:
    """The panel as it stood at ``time``: at most one version of each location and date."""
    moment = F.lit(time)
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def panel_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Add the case feed to its stored history; each input folder has its own unless ``table`` names one."""
    return add_reports(feeds.case_reports(spark, data_dir), table or table_for("case_report_history", data_dir))
