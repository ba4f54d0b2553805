"""The clean panel and the case trend, against DuckDB and on made-up reports."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from strata.plans import clean_panel, panel_sql
from strata.sources import feeds
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(clean_panel.clean_panel, panel_sql.CLEAN_PANEL_SQL), (clean_panel.case_trend, panel_sql.CASE_TREND_SQL)]
)
def test_matches_duckdb(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def at(hour: int) -> datetime:
    return datetime(2021, 5, 1, hour)


def cases(spark, rows):
    """Made-up case reports from (location, date, new cases, time of report)."""
    full = [("X", "", place, day, 1000, 100, new, "5.0", when) for place, day, new, when in rows]
    return spark.createDataFrame(full, feeds.CASE_REPORTS_SCHEMA)


def test_latest_version_counts_however_the_location_is_spelled(spark):
    case = cases(
        spark,
        [
            ("Öland", "1/5/2021", 1, at(1)),
            (" öland ", "01/05/2021", 2, at(2)),
            (" öland ", "01/05/2021", 2, at(2)),
            ("Öland", "01/05/2021", 3, at(2)),
            ("Öland", "31/02/2021", 4, at(3)),
            ("Öland", "3/5/2021", None, at(3)),
        ],
    )
    doses = [("ÖLAND", "30/4/2021", "10", at(1)), ("öland", "1/5/2021", "", at(1)), ("Öland", "2/5/2021", "5.0", at(1))]
    vacc = spark.createDataFrame(doses, feeds.VACCINATION_REPORTS_SCHEMA)
    rows = {r.report_date: r for r in clean_panel.clean_panel_of(case, vacc).collect()}
    assert set(rows) == {date(2021, 5, 1), date(2021, 5, 3)}
    first, second = rows[date(2021, 5, 1)], rows[date(2021, 5, 3)]
    assert (first.location, first.new_cases, first.continent) == ("Öland", 3, None)
    assert (first.new_vaccinations, first.cumulative_doses, second.cumulative_doses) == (None, 10, 15)
    assert first.infection_rate == 10.0 and first.death_percentage == 5.0 and first.percent_vaccinated == 1.0
    none = clean_panel.clean_panel_of(case, vacc.where("false")).collect()
    assert [r.cumulative_doses for r in none] == [None, None]


def test_trend_skips_missing_days(spark):
    case = cases(spark, [("A", f"{d}/5/2021", n, at(1)) for d, n in [(1, 10), (2, 20), (8, 40), (9, None), (16, 5), (20, -5)]])
    trend = {r.report_date.day: (r.mean_7d, r.change_percent) for r in clean_panel.case_trend_of(case).collect()}
    assert trend == {1: (10.0, None), 2: (15.0, None), 8: (30.0, 200.0), 9: (40.0, pytest.approx(500 / 3)), 16: (5.0, -87.5), 20: (0.0, None)}


def test_view_outlasts_the_session_and_reruns_replace_rows(spark, sf0001):
    names = {"table": "panel_again", "view": "panel_again_view", "quarantine": "panel_again_bad"}
    first = clean_panel.clean_panel(spark, sf0001, **names).count()
    clean_panel.clean_panel(spark, sf0001, **names)
    other = spark.newSession()
    assert other.table("panel_again_view").count() == other.table("panel_again").count() == first > 0
    case, vacc = feeds.case_reports(spark, sf0001), feeds.vaccination_reports(spark, sf0001)
    bad = other.table("panel_again_bad")
    unread = sum(feed.where(clean_panel.parse_dmy("date").isNull()).count() for feed in (case, vacc))
    assert bad.count() == unread > 0
    back = bad.where("feed = 'case_reports'").select(F.from_json("record", feeds.CASE_REPORTS_SCHEMA).alias("r")).select("r.*")
    assert back.exceptAll(case).count() == 0
