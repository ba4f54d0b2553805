"""Waves of infection: times in which a location reports more cases than it usually does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.expressions import ratio_percent
from strata.plans.clean_panel import TREND_DAYS, latest_cases
from strata.sources import feeds
from strata.sources.tables import publish_table

WAVES_TABLE = "outbreak_waves"


def outbreak_waves_of(case: DataFrame) -> DataFrame:
    """Start, peak, end and size of each wave.

    A wave is a run of reported days on which the mean of the last week's new cases lies above
    the location's mean over all its days. Days without a report don't end it. All windows
    share one sort of one row per location and day.
    """
    place = Window.partitionBy("place")
    by_day = place.orderBy(F.unix_date("report_date"))
    days = latest_cases(case).select(
        "*",
        F.avg("new_cases").over(by_day.rangeBetween(1 - TREND_DAYS, 0)).alias("mean_7d"),
        F.avg("new_cases").over(place).alias("usual"),
    )
    days = days.withColumn("high", F.coalesce(F.col("mean_7d") > F.col("usual"), F.lit(False)))
    # Days of one wave have the same number of calm days before them.
    days = days.withColumn("calm_days", F.count_if(~F.col("high")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    peak = F.max_by(F.struct("report_date", "mean_7d", "population"), F.struct("mean_7d", -F.unix_date("report_date")))
    waves = days.where("high").groupBy("place", "calm_days").agg(
        F.min_by("location", "report_date").alias("location"),
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        peak.alias("peak"),
        F.sum("new_cases").alias("wave_cases"),
    )
    return waves.select(
        "location",
        F.row_number().over(place.orderBy("start_date")).alias("wave"),
        "start_date",
        "end_date",
        F.col("peak.report_date").alias("peak_date"),
        F.col("peak.mean_7d").alias("peak_mean_7d"),
        "wave_cases",
        ratio_percent("wave_cases", "peak.population").alias("percent_infected"),
    )


def outbreak_waves(spark: SparkSession, data_dir: str, table: str = WAVES_TABLE) -> DataFrame:
    """Find the waves in the raw case feed and store them. A rerun replaces the stored rows."""
    return publish_table(outbreak_waves_of(feeds.case_reports(spark, data_dir)), table)
