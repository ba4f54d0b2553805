"""Larger tables go to more tasks, so that a task's share stays the same."""

import pytest
from pyspark.sql import functions as F

from strata.operators import spread
from strata.plans import choice, panel

ROWS = 2_000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)


def largest_share(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def feeds_of(spark):
    day = F.date_format(F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 100).cast("int")), "dd/MM/yyyy")
    keys = spark.range(ROWS).select((F.col("id") / 100).cast("int").cast("string").alias("location"), day.alias("date"))
    case = keys.select(F.lit("Asia").alias("continent"), "*", F.lit(1000).cast("long").alias("population"))
    return case, keys.withColumn("new_vaccinations", F.lit("2"))


@pytest.mark.parametrize("text_order", [False, True])
def test_running_totals_of_more_rows_take_more_tasks(spark, small_tasks, text_order):
    rows = panel.rolling_rows(*feeds_of(spark), text_order=text_order)
    assert largest_share(rows) < 150
    totals = rows.groupBy("location").agg(F.max("rolling_people_vaccinated").alias("total"))
    assert [tuple(r) for r in totals.groupBy("total").count().collect()] == [(200, 20)]


def test_sorted_running_totals_of_more_rows_take_more_tasks(spark, small_tasks):
    rows = panel.rolling_vaccinations_of(*feeds_of(spark))
    assert largest_share(rows) < 150
    found = [(r.location, r.date) for r in rows.collect()]
    assert len(found) == ROWS and found == sorted(found)


def test_coverage_rows_of_more_rows_take_more_tasks(spark, small_tasks):
    assert largest_share(panel.coverage_rows_of(*feeds_of(spark))) < 150


def test_coverage_view_of_more_rows_takes_more_tasks(spark, small_tasks, tmp_path):
    for name, rows in zip(("case_reports", "vaccination_reports"), feeds_of(spark), strict=True):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert largest_share(panel.coverage_view(spark, str(tmp_path), "coverage_of_more_rows")) < 150


def test_vaccination_coverage_of_more_rows_take_more_tasks(spark, small_tasks):
    assert largest_share(panel.vaccination_coverage_of(*feeds_of(spark))) < 150


def answers_of(spark):
    at = F.col("id") % 3
    level = lambda name, *values: F.element_at(F.array(*map(F.lit, values)), ((F.hash("id", F.lit(name)) % 2 + 2) % 2 + 1).cast("int")).alias(name)
    return spark.range(ROWS * 3).select(
        F.lit(1).cast("long").alias("respondent_id"),
        ((F.col("id") - at) / 3).cast("long").alias("choice_id"),
        (at + 1).alias("alternative_id"),
        level("cloud_storage", "30gb", "2000gb"),
        level("customer_support", "no", "yes"),
        level("cloud_services", "email", "email, video"),
        level("price", "p6", "p12"),
        (at == 0).cast("int").alias("choice"),
    )


def test_design_matrix_of_more_rows_takes_more_tasks(spark, small_tasks, tmp_path):
    answers_of(spark).write.parquet(f"{tmp_path}/choice_answers.parquet")
    rows = choice.choice_design_matrix(spark, str(tmp_path))
    assert largest_share(rows) < 150
    assert rows.count() == ROWS * 3


def test_choice_sets_of_more_rows_take_more_tasks(spark, small_tasks):
    study = choice.fitting_rows(answers_of(spark))
    assert largest_share(study.rows) < 150
    assert study.rows.count() == ROWS * 3


def test_kept_answers_are_not_shuffled_again(spark):
    study = choice.fitting_rows(answers_of(spark), keep=True)
    try:
        predicted = choice.predicted_of(choice.probabilities_of(study, study.fit("numeric")))
        assert len(predicted.collect()) == ROWS
        assert "ENSURE_REQUIREMENTS" not in predicted._jdf.queryExecution().executedPlan().toString()
    finally:
        study.clean.unpersist()
