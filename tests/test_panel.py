"""Panel reports against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from strata.plans import panel, panel_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (panel.panel_exclude_code, panel_sql.PANEL_EXCLUDE_CODE_SQL),
    (panel.panel_listing, panel_sql.PANEL_LISTING_SQL),
    (panel.death_percentage, panel_sql.DEATH_PERCENTAGE_SQL),
    (panel.infection_rate_location, panel_sql.INFECTION_RATE_LOCATION_SQL),
    (panel.infection_rate_all, panel_sql.INFECTION_RATE_ALL_SQL),
    (panel.peak_infection_rate, panel_sql.PEAK_INFECTION_RATE_SQL),
    (panel.peak_deaths_location, panel_sql.PEAK_DEATHS_LOCATION_SQL),
    (panel.peak_deaths_continent, panel_sql.PEAK_DEATHS_CONTINENT_SQL),
    (panel.panel_join, panel_sql.PANEL_JOIN_SQL),
    (panel.daily_vaccinations, panel_sql.DAILY_VACCINATIONS_SQL),
    (panel.rolling_vaccinations, panel_sql.ROLLING_VACCINATIONS_SQL),
    (panel.rolling_vaccinations_text_order, panel_sql.ROLLING_VACCINATIONS_TEXT_ORDER_SQL),
    (panel.vaccination_coverage, panel_sql.VACCINATION_COVERAGE_SQL),
    (panel.coverage_view, panel_sql.COVERAGE_VIEW_SQL),
    (panel.coverage_load, panel_sql.COVERAGE_LOAD_SQL),
    (panel.typed_case_reports, panel_sql.TYPED_CASE_REPORTS_SQL),
    (panel.typed_vaccination_reports, panel_sql.TYPED_VACCINATION_REPORTS_SQL),
    (panel.panel_key_duplicates, panel_sql.PANEL_KEY_DUPLICATES_SQL),
    (panel.case_reports_upsert, panel_sql.CASE_REPORTS_UPSERT_SQL),
    (panel.continent_toll, panel_sql.CONTINENT_TOLL_SQL),
    (panel.unmatched_vaccinations, panel_sql.UNMATCHED_VACCINATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_panel_matches_duckdb(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same_rows(got, want)


def test_sorted_reports_are_sorted(spark, sf001):
    rows = panel.panel_listing(spark, sf001).collect()
    locs = [r.location for r in rows]
    assert locs == sorted(locs, key=lambda s: s.encode("utf-8"))
    rates = [r.max_infection_rate for r in panel.peak_infection_rate(spark, sf001).collect()]
    non_null = [r for r in rates if r is not None]
    assert rates[: len(rates) - len(non_null)] == [None] * (len(rates) - len(non_null))
    assert non_null == sorted(non_null)


def test_coverage_load_rerun_keeps_one_copy(spark, sf0001):
    first = panel.coverage_load(spark, sf0001).count()
    second = panel.coverage_load(spark, sf0001).count()
    assert first == second > 0


def test_upsert_is_idempotent(spark, sf0001):
    a = sorted(panel.case_reports_upsert(spark, sf0001, table="upsert_twice").collect())
    b = sorted(panel.case_reports_upsert(spark, sf0001, table="upsert_twice").collect())
    assert a == b
