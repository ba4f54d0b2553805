"""One clean panel from both raw daily feeds: each location and day once.

Reports of one location may spell its name with other letter case or outer spaces, repeat
rows, and replace earlier versions. The latest version of each location and day counts.
Versions are reduced before they cross the network, and windows run over one row per
location and day, so a location with very many reports costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.expressions import parse_dmy, percent_change, ratio_percent
from strata.plans.panel import typed_case_rows, typed_vaccination_rows
from strata.sources import feeds
from strata.sources.tables import publish_table, publish_view

PANEL_TABLE = "clean_panel"
PANEL_VIEW = "clean_panel_chart"
QUARANTINE_TABLE = "clean_panel_quarantine"
TREND_DAYS = 7


def latest_reports(typed: DataFrame) -> DataFrame:
    """One row per location (``place``, however it is spelled) and ``report_date``: the one reported last.

    ``typed`` also has the raw ``date``. Rows without a readable date are left out. Of versions
    reported at once the greatest location text counts, then the greatest date text.
    """
    values = F.struct(*(c for c in typed.columns if c not in ("report_date", "date", "reported_at")))
    latest = F.max_by(values, F.struct("reported_at", "location", "date")).alias("kept")
    place = F.lower(F.trim("location")).alias("place")
    return typed.where(F.col("report_date").isNotNull()).groupBy(place, "report_date").agg(latest).select("place", "report_date", "kept.*")


def latest_cases(case: DataFrame) -> DataFrame:
    return latest_reports(typed_case_rows(case, "date"))


def clean_panel_of(case: DataFrame, vacc: DataFrame) -> DataFrame:
    """The latest case row of each location and day with its doses, running doses and rates.

    Running doses count every day with a dose report, also those without a case report.
    """
    doses = latest_reports(typed_vaccination_rows(vacc, "date")).drop("location")
    days = latest_cases(case).withColumn("reported", F.lit(True)).join(doses, ["place", "report_date"], "full")
    so_far = Window.partitionBy("place").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("cumulative_doses", F.sum("new_vaccinations").over(so_far)).where("reported")
    return days.select(
        "location",
        "report_date",
        "continent",
        "population",
        "total_cases",
        "new_cases",
        "total_deaths",
        "new_vaccinations",
        "cumulative_doses",
        ratio_percent("total_cases", "population").alias("infection_rate"),
        ratio_percent("total_deaths", "total_cases").alias("death_percentage"),
        ratio_percent("cumulative_doses", "population").alias("percent_vaccinated"),
    )


def quarantined_of(feed: DataFrame, name: str) -> DataFrame:
    """Rows of a feed whose date cannot be read, whole, as JSON beside their location and date text."""
    record = F.to_json(F.struct(*feed.columns), {"ignoreNullFields": "false"}).alias("record")
    return feed.where(parse_dmy("date").isNull()).select(F.lit(name).alias("feed"), "location", "date", record)


def clean_panel(
    spark: SparkSession, data_dir: str, table: str = PANEL_TABLE, view: str = PANEL_VIEW, quarantine: str = QUARANTINE_TABLE
) -> DataFrame:
    """Build the panel from both raw feeds, store it, and read it through its lasting view.

    Rows with unreadable dates go to the quarantine table. A rerun replaces the stored rows.
    """
    case, vacc = feeds.case_reports(spark, data_dir), feeds.vaccination_reports(spark, data_dir)
    publish_table(quarantined_of(case, "case_reports").union(quarantined_of(vacc, "vaccination_reports")), quarantine)
    publish_table(clean_panel_of(case, vacc), table)
    return publish_view(spark, view, table)


def case_trend_of(case: DataFrame) -> DataFrame:
    """Mean new cases of the week up to each reported day, and its change against the week before."""
    by_day = Window.partitionBy("place").orderBy(F.unix_date("report_date"))
    week = F.avg("new_cases").over(by_day.rangeBetween(1 - TREND_DAYS, 0))
    days = latest_cases(case).select("place", "location", "report_date", "new_cases", week.alias("mean_7d"))
    # A location has one row a day, so this frame is the row of that day or nothing.
    earlier = F.max("mean_7d").over(by_day.rangeBetween(-TREND_DAYS, -TREND_DAYS))
    days = days.withColumn("earlier", earlier)
    return days.select("location", "report_date", "new_cases", "mean_7d", percent_change("mean_7d", "earlier").alias("change_percent"))


def case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day mean of new cases per location and day. Missing days are neither filled in nor counted."""
    return case_trend_of(feeds.case_reports(spark, data_dir))
