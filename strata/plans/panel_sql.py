"""DuckDB statements that state what the panel reports return.

They run over views named after the input tables and serve as independent
checks of the Spark jobs in :mod:`strata.plans.panel`. The lenient-cast and date
rules are spelled out with the same regular expressions as the Spark helpers.
"""

from __future__ import annotations


def _lenient_int(col: str) -> str:
    digits = f"regexp_extract({col}, '^\\s*([+-]?[0-9]+)', 1)"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {digits} = '' THEN 0::BIGINT "
        f"ELSE TRY_CAST({digits} AS BIGINT) END)"
    )


def _lenient_double(col: str) -> str:
    num = f"regexp_extract({col}, '^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)', 1)"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {num} = '' THEN 0.0::DOUBLE "
        f"ELSE TRY_CAST({num} AS DOUBLE) END)"
    )


def _dmy(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END)"
    )


def _pct(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"


PANEL_EXCLUDE_CODE_SQL = "SELECT * FROM case_reports WHERE NOT (iso_code ILIKE '%OWID_AFR%')"

PANEL_LISTING_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM case_reports WHERE continent IS NOT NULL ORDER BY location
"""

DEATH_PERCENTAGE_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {_pct(_lenient_double('total_deaths'), 'total_cases')} AS death_percentage
FROM case_reports
WHERE location ILIKE '%United Kingdom%' AND continent IS NOT NULL
ORDER BY location
"""

INFECTION_RATE_LOCATION_SQL = f"""
SELECT location, date, population, total_cases, {_pct('total_cases', 'population')} AS infection_rate
FROM case_reports
WHERE location ILIKE '%United Kingdom%' AND continent IS NOT NULL
ORDER BY location
"""

INFECTION_RATE_ALL_SQL = f"""
SELECT location, date, population, total_cases, {_pct('total_cases', 'population')} AS infection_rate
FROM case_reports ORDER BY location
"""

PEAK_INFECTION_RATE_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max({_pct('total_cases', 'population')}) AS max_infection_rate
FROM case_reports WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY max_infection_rate ASC NULLS FIRST
"""

PEAK_DEATHS_LOCATION_SQL = f"""
SELECT location, max({_lenient_int('total_deaths')}) AS highest_death_count
FROM case_reports
WHERE NOT (iso_code ILIKE '%OWID_AFR%')
  AND lower(location) NOT IN ('europe', 'high income', 'north america', 'south america', 'european union')
GROUP BY location
ORDER BY highest_death_count DESC NULLS LAST
"""

PEAK_DEATHS_CONTINENT_SQL = f"""
SELECT continent, max({_lenient_int('total_deaths')}) AS highest_death_count
FROM case_reports WHERE continent IS NOT NULL
GROUP BY continent
ORDER BY highest_death_count DESC NULLS LAST
"""

PANEL_JOIN_SQL = """
SELECT c.iso_code, c.continent, c.location, c.date, c.population, c.total_cases, c.new_cases,
       c.total_deaths, c.reported_at, v.new_vaccinations, v.reported_at AS vac_reported_at
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
"""

DAILY_VACCINATIONS_SQL = """
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations AS new_vacc_per_day
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
ORDER BY c.location, c.date
"""

_RUNNING = (
    f"CAST(SUM({_lenient_int('v.new_vaccinations')}) OVER (PARTITION BY c.location "
    f"ORDER BY {_dmy('c.date')} ASC NULLS FIRST "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)"
)

ROLLING_VACCINATIONS_SQL = f"""
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations AS new_vacc_per_day,
       {_RUNNING} AS rolling_people_vaccinated
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
ORDER BY c.location, c.date
"""

ROLLING_VACCINATIONS_TEXT_ORDER_SQL = f"""
SELECT c.location, c.date, v.new_vaccinations,
       CAST(SUM({_lenient_int('v.new_vaccinations')}) OVER (PARTITION BY c.location
            ORDER BY c.date COLLATE "C" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_people_vaccinated
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
"""

VACCINATION_COVERAGE_SQL = f"""
WITH pop_vs_vacc AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
         {_RUNNING} AS rolling_people_vaccinated
  FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
)
SELECT *, {_pct('rolling_people_vaccinated', 'population')} AS percent_vaccinated FROM pop_vs_vacc
"""

COVERAGE_VIEW_SQL = f"""
SELECT c.continent, c.location, CAST({_dmy('c.date')} AS TIMESTAMP) AS date, c.population,
       CASE WHEN NULLIF(v.new_vaccinations, '') IS NOT NULL
            THEN {_lenient_int('v.new_vaccinations')} END AS new_vaccinations,
       {_RUNNING} AS rolling_people_vaccinated
FROM case_reports c JOIN vaccination_reports v ON c.location = v.location AND c.date = v.date
WHERE c.continent IS NOT NULL
"""

COVERAGE_LOAD_SQL = f"""
SELECT *, {_pct('rolling_people_vaccinated', 'population')} AS percent_population_vaccinated
FROM ({COVERAGE_VIEW_SQL})
"""

TYPED_CASE_REPORTS_SQL = f"""
SELECT iso_code, NULLIF(continent, '') AS continent, location, {_dmy('date')} AS report_date,
       population, total_cases, new_cases,
       TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS total_deaths,
       reported_at
FROM case_reports WHERE {_dmy('date')} IS NOT NULL
"""

TYPED_VACCINATION_REPORTS_SQL = f"""
SELECT location, {_dmy('date')} AS report_date,
       TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT)
         AS new_vaccinations,
       reported_at
FROM vaccination_reports WHERE {_dmy('date')} IS NOT NULL
"""

PANEL_KEY_DUPLICATES_SQL = """
SELECT 'case_reports' AS table_name, location, date, count(*) AS n_rows,
       count(DISTINCT reported_at) AS n_versions,
       count(DISTINCT (iso_code, continent, location, date, population, total_cases, new_cases,
                       total_deaths, reported_at)) AS n_distinct_rows
FROM case_reports GROUP BY location, date HAVING count(*) > 1
UNION ALL
SELECT 'vaccination_reports', location, date, count(*), count(DISTINCT reported_at),
       count(DISTINCT (location, date, new_vaccinations, reported_at))
FROM vaccination_reports GROUP BY location, date HAVING count(*) > 1
"""

CASE_REPORTS_UPSERT_SQL = """
SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, reported_at
FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn
      FROM case_reports)
WHERE rn = 1
"""

PEAK_COUNTS_SQL = f"""
SELECT location, max(total_cases) AS highest_infection_count,
       max({_lenient_int('total_deaths')}) AS highest_death_count
FROM case_reports GROUP BY location
"""

VACCINATION_TOTALS_SQL = f"""
WITH daily AS (
  SELECT location, {_dmy('date')} AS report_date,
         CAST(SUM({_lenient_int('new_vaccinations')}) AS BIGINT) AS daily_doses
  FROM vaccination_reports WHERE {_dmy('date')} IS NOT NULL
  GROUP BY location, report_date
)
SELECT location, report_date, daily_doses,
       CAST(SUM(daily_doses) OVER (PARTITION BY location ORDER BY report_date) AS BIGINT)
         AS cumulative_doses
FROM daily
"""

_DEATHS = "TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT)"

CONTINENT_TOLL_SQL = f"""
WITH peaks AS (
  SELECT continent, location, max(population) AS p, max(total_cases) AS c, max({_DEATHS}) AS d
  FROM case_reports WHERE continent <> '' GROUP BY continent, location)
SELECT continent, count(*) AS n_locations, sum(p)::BIGINT AS population, sum(c)::BIGINT AS total_cases,
       sum(d)::BIGINT AS total_deaths, sum(d) / NULLIF(sum(c), 0) * 100 AS death_percentage,
       sum(c) FILTER (WHERE p IS NOT NULL) / NULLIF(sum(p), 0) * 100 AS infection_rate,
       sum(d) FILTER (WHERE p IS NOT NULL) / NULLIF(sum(p), 0) * 100 AS death_rate
FROM peaks GROUP BY continent
"""

UNMATCHED_VACCINATIONS_SQL = f"""
WITH reports AS (
  SELECT location, TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS doses,
         NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.location = v.location AND c.date = v.date) AS lost,
         (lower(trim(location)), {_dmy('date')}) IN (
           SELECT (lower(trim(location)), {_dmy('date')}) FROM case_reports
           WHERE location IS NOT NULL AND {_dmy('date')} IS NOT NULL) AND {_dmy('date')} IS NOT NULL AS respelled
  FROM vaccination_reports v)
SELECT location, count(*) AS n_rows, count(*) FILTER (WHERE lost) AS n_lost,
       (sum(doses) FILTER (WHERE lost))::BIGINT AS lost_doses, count(*) FILTER (WHERE lost AND respelled) AS n_recoverable
FROM reports GROUP BY location HAVING n_lost > 0
"""


def _latest(table: str, columns: str) -> str:
    """The last version of each location, however spelled, and day of a feed."""
    return f"""
SELECT lower(trim(location)) AS place, {_dmy('date')} AS report_date, {columns}
FROM {table} WHERE {_dmy('date')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY place, report_date ORDER BY reported_at DESC, location DESC, date DESC) = 1
"""


_LATEST_CASES = _latest(
    "case_reports", f"location, NULLIF(continent, '') AS continent, population, total_cases, new_cases, {_DEATHS} AS total_deaths"
)
_LATEST_DOSES = _latest(
    "vaccination_reports",
    "TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS new_vaccinations",
)

CLEAN_PANEL_SQL = f"""
WITH cases AS ({_LATEST_CASES}), doses AS ({_LATEST_DOSES}), panel AS (
  SELECT c.*, d.new_vaccinations,
         (SELECT sum(e.new_vaccinations)::BIGINT FROM doses e
          WHERE e.place = c.place AND e.report_date <= c.report_date) AS cumulative_doses
  FROM cases c LEFT JOIN doses d USING (place, report_date))
SELECT location, report_date, continent, population, total_cases, new_cases, total_deaths, new_vaccinations, cumulative_doses,
       total_cases / NULLIF(population, 0) * 100 AS infection_rate,
       total_deaths / NULLIF(total_cases, 0) * 100 AS death_percentage,
       cumulative_doses / NULLIF(population, 0) * 100 AS percent_vaccinated
FROM panel
"""

CASE_TREND_SQL = f"""
WITH cases AS ({_LATEST_CASES}), means AS (
  SELECT c.place, c.location, c.report_date, c.new_cases, avg(w.new_cases) AS mean_7d
  FROM cases c JOIN cases w ON w.place = c.place AND w.report_date BETWEEN c.report_date - 6 AND c.report_date
  GROUP BY ALL)
SELECT m.location, m.report_date, m.new_cases, m.mean_7d, (m.mean_7d - e.mean_7d) / NULLIF(e.mean_7d, 0) * 100 AS change_percent
FROM means m LEFT JOIN means e ON e.place = m.place AND e.report_date = m.report_date - 7
"""

PANEL_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT ON (location, date, reported_at) * FROM case_reports)
SELECT iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, reported_at AS valid_from,
       lead(reported_at) OVER versions_in_order AS valid_to, row_number() OVER versions_in_order AS version
FROM versions WINDOW versions_in_order AS (PARTITION BY location, date ORDER BY reported_at)
"""

OUTBREAK_WAVES_SQL = f"""
WITH cases AS ({_LATEST_CASES}), means AS (
  SELECT c.place, c.location, c.report_date, c.new_cases, c.population, avg(w.new_cases) AS mean_7d
  FROM cases c JOIN cases w ON w.place = c.place AND w.report_date BETWEEN c.report_date - 6 AND c.report_date
  GROUP BY ALL),
usual AS (SELECT place, avg(new_cases) AS level FROM cases GROUP BY place),
marked AS (
  SELECT m.*, coalesce(mean_7d > level, false) AS high, row_number() OVER (PARTITION BY place ORDER BY report_date) AS nth
  FROM means m JOIN usual USING (place)),
runs AS (
  SELECT *, nth - row_number() OVER (PARTITION BY place ORDER BY report_date) AS run FROM marked WHERE high),
waves AS (
  SELECT place, first(location ORDER BY report_date) AS location, min(report_date) AS start_date, max(report_date) AS end_date,
         first(report_date ORDER BY mean_7d DESC, report_date) AS peak_date, max(mean_7d) AS peak_mean_7d,
         sum(new_cases)::BIGINT AS wave_cases,
         first(coalesce(population, 0) ORDER BY mean_7d DESC, report_date) AS people
  FROM runs GROUP BY place, run)
SELECT location, row_number() OVER (PARTITION BY place ORDER BY start_date) AS wave, start_date, end_date, peak_date,
       peak_mean_7d, wave_cases, wave_cases / NULLIF(people, 0) * 100 AS percent_infected
FROM waves
"""
