"""Exact nearest neighbours against brute force, on made-up points and on the survey."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import neighbours
from strata.plans import similar, survey
from strata.sources.tables import cut_lineage


@pytest.mark.parametrize("n,axes,grid", [(3000, 3, None), (3000, 2, 60), (4, 2, None), (1, 1, None)])
def test_neighbours_equal_brute_force(spark, monkeypatch, n, axes, grid):
    """Small cells, so that most neighbours of some points lie in other cells."""
    monkeypatch.setattr(neighbours, "CELL_POINTS", 40)
    random = np.random.default_rng(n)
    points = random.normal(0, 1, (n, axes)) ** 3
    if grid:
        points = np.unique(random.integers(0, grid, (n, axes)).astype(float), axis=0)
    rows = [(i, p.tolist(), i % 7 != 0) for i, p in enumerate(points)]
    table = cut_lineage(spark.createDataFrame(rows, "point long, at array<double>, seeks boolean").repartition(4))
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, 5).orderBy("point", "rank").collect():
        found[r.point].append((r.neighbour, r.distance))
    for i, place in enumerate(points):
        others = np.sort(np.delete(np.sqrt(((points - place) ** 2).sum(1)), i))[:5] if i % 7 else []
        assert [d for _, d in found[i]] == pytest.approx(list(others))
        assert len({j for j, _ in found[i]} - {i}) == len(others)
        assert all(np.linalg.norm(points[j] - place) == pytest.approx(d) for j, d in found[i])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_five_most_similar_responses(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    z = survey.standardized_ratings(spark, data_dir).collect()
    ratings = {(r.respondent_id, r.submitted_at): np.array(r[2:]) for r in z}
    table = np.array(list(ratings.values()))
    found = defaultdict(list)
    for r in similar.similar_respondents(spark, data_dir).orderBy("neighbour_rank").collect():
        found[r.respondent_id, r.submitted_at].append(((r.neighbour_respondent_id, r.neighbour_submitted_at), r.distance))
        assert r.neighbour_rank == len(found[r.respondent_id, r.submitted_at])
    assert set(found) == set(ratings)
    for i, (response, near) in enumerate((key, found[key]) for key in ratings):
        nearest = np.sort(np.delete(np.sqrt(((table - table[i]) ** 2).sum(1)), i))[:5]
        assert [d for _, d in near] == pytest.approx(nearest, abs=1e-9)
        assert len({key for key, _ in near} - {response}) == 5


def test_few_responses_and_many_alike(spark):
    alike = [(i, 0, 1.0, 2.0) for i in range(40)] + [(50, 0, 1.5, 2.0), (50, 1, 1.5, 2.0)]
    rows = spark.createDataFrame(alike, "respondent_id long, submitted_at long, a double, b double")
    found = similar.nearest_responses(rows, ["a", "b"]).groupBy("respondent_id", "submitted_at").agg(F.collect_list("distance").alias("d"))
    distances = {(r.respondent_id, r.submitted_at): r.d for r in found.collect()}
    assert distances == {(i, 0): [0.0] * 5 for i in range(40)} | {(50, 0): [0.0] + [0.5] * 4, (50, 1): [0.0] + [0.5] * 4}
    two = similar.nearest_responses(rows.where("respondent_id < 2"), ["a"]).collect()
    assert [(r.respondent_id, r.neighbour_respondent_id) for r in sorted(two)] == [(0, 1), (1, 0)]
    assert similar.nearest_responses(rows.where("false"), ["a"]).count() == 0
    assert similar.nearest_responses(rows, []).count() == 42 * 5
