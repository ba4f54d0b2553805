"""DuckDB statements that state what the survey profiling jobs return."""

RATINGS = ["variety_of_choice", "electronics", "furniture", "quality_of_service", "low_prices", "return_policy"]
_NUMERIC = ["respondent_id", *RATINGS, "age", "income"]


def _summary_row(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, min({c})::DOUBLE, quantile_cont({c}, 0.25), quantile_cont({c}, 0.5), "
        f"avg({c}), quantile_cont({c}, 0.75), max({c})::DOUBLE, count(*) FILTER (WHERE {c} IS NULL), count(*) "
        "FROM survey_responses"
    )


SURVEY_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    [_summary_row(c) for c in _NUMERIC]
    + [
        "SELECT 'professional', NULL, NULL, NULL, NULL, NULL, NULL, "
        "count(*) FILTER (WHERE professional IS NULL), count(*) FROM survey_responses"
    ]
)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in RATINGS)

STANDARDIZED_RATINGS_SQL = f"""
WITH input AS (SELECT * FROM survey_responses WHERE {_COMPLETE}),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in RATINGS)} FROM input)
SELECT DISTINCT respondent_id, submitted_at,
       {", ".join(f"({c} - m_{c}) / NULLIF(s_{c}, 0) AS z_{c}" for c in RATINGS)}
FROM input, stats
"""

STANDARDIZED_SUMMARY_SQL = f"""
WITH input AS (SELECT * FROM survey_responses WHERE {_COMPLETE}),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in RATINGS)} FROM input),
scaled AS (SELECT {", ".join(f"({c} - m_{c}) / NULLIF(s_{c}, 0) AS z_{c}" for c in RATINGS)} FROM input, stats)
""" + "\nUNION ALL\n".join(
    f"SELECT 'z_{c}' AS column_name, min(z_{c}), quantile_cont(z_{c}, 0.25), quantile_cont(z_{c}, 0.5), "
    f"avg(z_{c}), quantile_cont(z_{c}, 0.75), max(z_{c}), count(*) FROM scaled"
    for c in RATINGS
)

SURVEY_AUDIT_SQL = f"""
SELECT respondent_id, count(*) AS n_rows, count(DISTINCT (submitted_at,)) AS n_submissions,
       count(DISTINCT (submitted_at,)) FILTER (WHERE NOT ({_COMPLETE})) AS n_incomplete,
       count(DISTINCT (submitted_at,)) FILTER (WHERE coalesce(age, 0) = 0) AS n_without_age
FROM survey_responses GROUP BY respondent_id
HAVING n_rows > 1 OR n_incomplete > 0 OR n_without_age > 0
"""
