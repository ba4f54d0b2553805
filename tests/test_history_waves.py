"""Report history and outbreak waves, against DuckDB and on made-up reports."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from strata.plans import panel, panel_sql
from strata.plans.history import add_reports, as_of, panel_history, versions_of
from strata.plans.waves import outbreak_waves, outbreak_waves_of
from strata.sources import feeds
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(panel_history, panel_sql.PANEL_HISTORY_SQL), (outbreak_waves, panel_sql.OUTBREAK_WAVES_SQL)])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def at(hour: int) -> datetime:
    return datetime(2021, 5, 1, hour)


def cases(spark, rows):
    """Made-up case reports from (location, date, new cases, time of report)."""
    full = [("X", "", place, day, 1000, 100, new, "5.0", when) for place, day, new, when in rows]
    return spark.createDataFrame(full, feeds.CASE_REPORTS_SCHEMA)


def test_history_is_the_same_however_reports_arrive(spark):
    reports = [("A", "1/5/2021", 1, at(1)), ("A", "1/5/2021", 2, at(5)), ("A", "1/5/2021", 3, at(3)), ("B", "?", 4, at(2))]
    whole = sorted(versions_of(cases(spark, reports)).collect(), key=str)
    for batch in ([reports[1], reports[0]], [reports[0]], [reports[3], reports[2], reports[1]], reports):
        history = add_reports(cases(spark, batch), "history_in_batches")
    assert sorted(history.collect(), key=str) == whole
    spans = {(r.location, r.version): (r.new_cases, r.valid_from, r.valid_to) for r in whole}
    assert spans == {
        ("A", 1): (1, at(1), at(3)),
        ("A", 2): (3, at(3), at(5)),
        ("A", 3): (2, at(5), None),
        ("B", 1): (4, at(2), None),
    }
    known = {hour: sorted(r.new_cases for r in as_of(history, at(hour)).collect()) for hour in (0, 1, 2, 3, 4, 5)}
    assert known == {0: [], 1: [1], 2: [1, 4], 3: [3, 4], 4: [3, 4], 5: [2, 4]}


def test_valid_versions_are_the_latest_reports(spark, sf0001):
    history = panel_history(spark, sf0001)
    latest = panel.case_reports_upsert(spark, sf0001)
    now = history.where("valid_to IS NULL").withColumnRenamed("valid_from", "reported_at").select(*latest.columns)
    assert now.exceptAll(latest).count() == latest.exceptAll(now).count() == 0


def test_waves_span_missing_days_and_end_on_calm_ones(spark):
    new = {1: 0, 2: 60, 3: 60, 12: 60, 20: 0, 28: 90, 29: None}
    case = cases(spark, [("A" if d < 20 else " a", f"{d}/5/2021", n, at(1)) for d, n in new.items()] + [("B", "1/5/2021", None, at(1))])
    waves = [(r.location, r.wave, r.start_date.day, r.end_date.day, r.peak_date, r.wave_cases, r.percent_infected) for r in outbreak_waves_of(case).collect()]
    # The usual level is 45; the means are 0, 30, 40, 60, 0, 90 and 90.
    assert sorted(waves) == [
        (" a", 2, 28, 29, date(2021, 5, 28), 90, 9.0),
        ("A", 1, 12, 12, date(2021, 5, 12), 60, 6.0),
    ]
