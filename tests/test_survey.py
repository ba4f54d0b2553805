"""Survey jobs: DuckDB statements and the laws of each segmentation output."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from strata.plans import survey, survey_sql
from strata.sources.feeds import RATING_COLUMNS
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize(
    "job,sql",
    [
        (survey.survey_summary_stats, survey_sql.SURVEY_SUMMARY_STATS_SQL),
        (survey.standardized_ratings, survey_sql.STANDARDIZED_RATINGS_SQL),
        (survey.standardized_summary, survey_sql.STANDARDIZED_SUMMARY_SQL),
        (survey.survey_audit, survey_sql.SURVEY_AUDIT_SQL),
    ],
    ids=["survey_summary_stats", "standardized_ratings", "standardized_summary", "survey_audit"],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survey_profiles_match_duckdb(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def test_segment_outputs_are_consistent(spark, sf0001):
    prof = survey.segment_profile(spark, sf0001).collect()
    for k in (4, 5, 6):
        rows = [r for r in prof if r.k == k]
        assert len(rows) == k
        assert sum(r.prop for r in rows) == pytest.approx(1.0)
        assert sum(r.n * r.z_electronics for r in rows) == pytest.approx(0.0, abs=1e-8)
    conc = survey.segment_concordance(spark, sf0001).collect()
    n = sum(r.n for r in prof if r.k == 5)
    for k in (5, 6):
        cells = [r for r in conc if r.k == k]
        assert len(cells) == k * k and sum(r.n for r in cells) == n
    demo = survey.segment_demographics(spark, sf0001).collect()
    for r in demo:
        assert r.cell == f"{round(r.row_percent * 100, 2):.2f}% ({r.n})" or r.row_percent is None
    totals = [r for r in demo if r.segment == "Total" and r.level == "Total"]
    assert len(totals) == 3 and all(r.n == n for r in totals)


def test_kmeans_is_a_fixed_point(spark, sf0001):
    seg = survey.kmeans_segments(spark, sf0001).collect()
    assert sorted({r.cluster for r in seg}) == [1, 2, 3, 4, 5]
    z = survey.standardized_ratings(spark, sf0001).collect()
    lab = {(r.respondent_id, r.submitted_at): r.cluster for r in seg}
    x = np.array([[r[c] for c in survey.Z_COLUMNS] for r in z])
    y = np.array([lab[(r.respondent_id, r.submitted_at)] for r in z])
    cen = np.array([x[y == c].mean(0) for c in range(1, 6)])
    d = ((x[:, None, :] - cen[None]) ** 2).sum(2)
    assert np.all(d[np.arange(len(x)), y - 1] <= d.min(1) + 1e-9)
    summ = survey.kmeans_summary(spark, sf0001).collect()
    assert sum(r.size for r in summ) == len(x) or sum(r.size for r in summ) >= len(x)
    hr = survey.hit_rate(spark, sf0001).collect()[0]
    assert 0 < hr.hit_rate <= 1 and hr.n_matched <= hr.n_rows


def test_rating_distances_pairs(spark, sf0001):
    rows = survey.rating_distances(spark, sf0001).collect()
    ids = survey.standardized_ratings(spark, sf0001).count()
    assert len(rows) == ids * (ids - 1) // 2
    assert all(r.distance >= 0 for r in rows)
    assert all((r.respondent_a, r.submitted_a) < (r.respondent_b, r.submitted_b) for r in rows)


def test_a_changed_table_gets_a_new_tree(spark, tmp_path, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/survey_responses.parquet")
    for part in (rows.where("respondent_id % 2 = 0"), rows):
        part.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/survey_responses.parquet")
        spark.catalog.refreshByPath(str(tmp_path))
        complete = survey.input_rows(part).select("respondent_id", "submitted_at").distinct().count()
        assert survey.ward_cut(spark, str(tmp_path)).select("respondent_id", "submitted_at").distinct().count() == complete


def write_responses(folder, ratings: np.ndarray) -> str:
    """A survey table made up for the test: one respondent for each row of ratings, the first one stored twice."""
    n = len(ratings)
    columns = {"respondent_id": pa.array(range(n), pa.int64())}
    columns |= {c: pa.array(ratings[:, i], pa.int64()) for i, c in enumerate(RATING_COLUMNS)}
    columns["submitted_at"] = pa.array([datetime(2024, 1, 1)] * n, pa.timestamp("us", "UTC"))
    table = pa.table(columns)
    pq.write_table(pa.concat_tables([table, table.slice(0, 1)]), folder / "survey_responses.parquet")
    return str(folder)


def test_rating_distances_meet_in_tiles_without_a_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(survey, "TILE_ROWS", 7)
    ratings = np.random.default_rng(3).integers(1, 10, (40, len(RATING_COLUMNS)))
    found = survey.rating_distances(spark, write_responses(tmp_path, ratings))
    with_copy = np.vstack([ratings, ratings[:1]])
    z = (ratings - with_copy.mean(0)) / with_copy.std(0, ddof=1)
    rows = found.collect()
    distances = {(r.respondent_a, r.respondent_b): r.distance for r in rows}
    assert len(rows) == len(distances) == 40 * 39 // 2
    assert all(a < b and d == pytest.approx(np.linalg.norm(z[a] - z[b])) for (a, b), d in distances.items())
    assert {r.submitted_a for r in rows} == {r.submitted_b for r in rows}
    # Every row goes out once per tile, so the join must not send one side to all tasks.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
