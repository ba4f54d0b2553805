"""DuckDB statements that state what the descriptive choice jobs return.

They run over views named after the input tables and check the Spark jobs in
:mod:`strata.plans.choice` independently.
"""

CHOICE_DESCRIPTIVES_SQL = """
SELECT avg(CAST(replace(price, 'p', '') AS DOUBLE)) AS mean_price_n,
       CAST(count(*) FILTER (WHERE cloud_storage = '30gb' AND choice = 1) AS BIGINT) AS n_30gb_chosen,
       CAST(count(DISTINCT respondent_id) AS BIGINT) AS n_respondents,
       CAST(count(DISTINCT respondent_id) FILTER (WHERE cloud_services = 'email' AND choice = 1) AS BIGINT)
         AS n_email_only_respondents,
       100.0 * count(DISTINCT respondent_id) FILTER (WHERE cloud_services = 'email' AND choice = 1)
         / count(DISTINCT respondent_id) AS pct_email_only
FROM choice_answers
"""

CHOICE_SET_AUDIT_SQL = """
SELECT * FROM (
  SELECT choice_id, count(*) AS n_rows, count(DISTINCT alternative_id) AS n_alternatives,
         count(DISTINCT respondent_id) AS n_respondents,
         count(DISTINCT alternative_id) FILTER (WHERE choice = 1) AS n_chosen,
         count(*) FILTER (WHERE choice IS NULL) AS n_null_choice
  FROM choice_answers GROUP BY choice_id)
WHERE n_rows > n_alternatives OR n_respondents > 1 OR n_chosen <> 1 OR n_null_choice > 0 OR n_alternatives <> 3
"""

ATTRIBUTE_LEVELS_SQL = """
WITH long AS (
  SELECT 'cloud_storage' AS attribute, cloud_storage AS level, '30gb' AS base FROM choice_answers
  UNION ALL SELECT 'customer_support', customer_support, 'no' FROM choice_answers
  UNION ALL SELECT 'cloud_services', cloud_services, 'email' FROM choice_answers
  UNION ALL SELECT 'price', price, 'p6' FROM choice_answers
), counted AS (
  SELECT attribute, level, level = any_value(base) AS is_baseline, count(*) AS n_rows FROM long GROUP BY attribute, level
)
SELECT attribute, level,
       CAST(row_number() OVER (PARTITION BY attribute ORDER BY NOT is_baseline, level COLLATE "C") AS INTEGER) AS code,
       is_baseline, n_rows
FROM counted
"""

OBSERVED_CHOICE_SQL = """
SELECT DISTINCT respondent_id, choice_id, alternative_id FROM choice_answers WHERE choice = 1
"""

CHOICE_DESIGN_MATRIX_SQL = """
SELECT DISTINCT respondent_id, choice_id, alternative_id, choice,
       CAST(cloud_storage = '2000gb' AS DOUBLE) AS cloud_storage_2000gb,
       CAST(cloud_storage = '5000gb' AS DOUBLE) AS cloud_storage_5000gb,
       CAST(customer_support = 'yes' AS DOUBLE) AS customer_support_yes,
       CAST(cloud_services = 'email, video' AS DOUBLE) AS cloud_services_email_video,
       CAST(cloud_services = 'email, video, productivity' AS DOUBLE) AS cloud_services_email_video_productivity,
       CAST(price = 'p12' AS DOUBLE) AS price_p12,
       CAST(price = 'p18' AS DOUBLE) AS price_p18,
       CAST(replace(price, 'p', '') AS DOUBLE) AS price_n
FROM choice_answers
"""

CHOICE_SUMMARY_STATS_SQL = """
SELECT 'respondent_id' AS column_name, min(respondent_id)::DOUBLE, quantile_cont(respondent_id, 0.25),
       quantile_cont(respondent_id, 0.5), avg(respondent_id), quantile_cont(respondent_id, 0.75),
       max(respondent_id)::DOUBLE, count(*) FILTER (WHERE respondent_id IS NULL), count(*) FROM choice_answers
UNION ALL
SELECT 'choice_id', min(choice_id)::DOUBLE, quantile_cont(choice_id, 0.25), quantile_cont(choice_id, 0.5),
       avg(choice_id), quantile_cont(choice_id, 0.75), max(choice_id)::DOUBLE,
       count(*) FILTER (WHERE choice_id IS NULL), count(*) FROM choice_answers
UNION ALL
SELECT 'alternative_id', min(alternative_id)::DOUBLE, quantile_cont(alternative_id, 0.25),
       quantile_cont(alternative_id, 0.5), avg(alternative_id), quantile_cont(alternative_id, 0.75),
       max(alternative_id)::DOUBLE, count(*) FILTER (WHERE alternative_id IS NULL), count(*) FROM choice_answers
UNION ALL
SELECT 'choice', min(choice)::DOUBLE, quantile_cont(choice, 0.25), quantile_cont(choice, 0.5), avg(choice),
       quantile_cont(choice, 0.75), max(choice)::DOUBLE, count(*) FILTER (WHERE choice IS NULL), count(*)
FROM choice_answers
UNION ALL
SELECT 'cloud_storage', NULL, NULL, NULL, NULL, NULL, NULL, count(*) FILTER (WHERE cloud_storage IS NULL), count(*)
FROM choice_answers
UNION ALL
SELECT 'customer_support', NULL, NULL, NULL, NULL, NULL, NULL, count(*) FILTER (WHERE customer_support IS NULL),
       count(*) FROM choice_answers
UNION ALL
SELECT 'cloud_services', NULL, NULL, NULL, NULL, NULL, NULL, count(*) FILTER (WHERE cloud_services IS NULL),
       count(*) FROM choice_answers
UNION ALL
SELECT 'price', NULL, NULL, NULL, NULL, NULL, NULL, count(*) FILTER (WHERE price IS NULL), count(*)
FROM choice_answers
"""
