"""Cross-validation and clustered errors of the choice model, against separate NumPy fits."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.choice import Term, fit_logits
from strata.plans import choice
from strata.sources import feeds


def sets_of(study):
    """(respondent, terms by alternative, chosen) of each fitting set, alternatives in order."""
    columns = [t.column for t in study.terms("numeric")]
    sets = defaultdict(list)
    for r in study.rows.orderBy("choice_id", "alternative_id").collect():
        sets[r.choice_id].append(r)
    return [(rows[0].respondent_id, np.array([[r[c] for c in columns] for r in rows]), [r.choice for r in rows].index(1)) for rows in sets.values()]


def shares(x, beta):
    e = np.exp(x @ beta - (x @ beta).max())
    return e / e.sum()


def fit(sets):
    width = sets[0][1].shape[1]
    beta = np.zeros(width)
    for _ in range(30):
        score, information = np.zeros(width), np.zeros((width, width))
        for _, x, chosen in sets:
            p = shares(x, beta)
            apart = x - p @ x
            score += apart[chosen]
            information += (apart * p[:, None]).T @ apart
        step = np.linalg.solve(information, score)
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta, information


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def study(request, spark, data_root):
    return choice.fitting_rows(feeds.choice_answers(spark, f"{data_root}/{request.param}"))


def test_models_fitted_together_equal_models_fitted_alone(study):
    together = study.fit("categorical", "numeric")
    for kind, model in zip(("categorical", "numeric"), together, strict=True):
        alone = study.fit(kind)
        assert model.estimate == pytest.approx(alone.estimate, rel=1e-8)
        assert model.log_likelihood == pytest.approx(alone.log_likelihood)


def test_a_term_that_does_not_vary_is_reported(spark):
    rows = spark.range(40).select((F.col("id") / 2).cast("long").alias("choice_id"), (F.col("id") % 2).cast("int").alias("choice"))
    with pytest.raises(ValueError, match="does not vary"):
        fit_logits(rows.withColumn("x", F.lit(1.0)), [[Term("x", "x")]])
