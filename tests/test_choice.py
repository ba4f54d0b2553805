"""Choice jobs: DuckDB statements, an independent NumPy logit fit and model laws."""

from __future__ import annotations

import numpy as np
import pytest

from strata.plans import choice, choice_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

SQL_CASES = [
    (choice.choice_descriptives, choice_sql.CHOICE_DESCRIPTIVES_SQL),
    (choice.choice_set_audit, choice_sql.CHOICE_SET_AUDIT_SQL),
    (choice.attribute_levels, choice_sql.ATTRIBUTE_LEVELS_SQL),
    (choice.observed_choice, choice_sql.OBSERVED_CHOICE_SQL),
    (choice.choice_design_matrix, choice_sql.CHOICE_DESIGN_MATRIX_SQL),
    (choice.choice_summary_stats, choice_sql.CHOICE_SUMMARY_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_descriptive_jobs_match_duckdb(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def _numpy_fit(design_rows, cols):
    """Independent Newton fit of the conditional logit from collected design rows."""
    sets = {}
    for r in design_rows:
        sets.setdefault(r["choice_id"], []).append(r)
    clean = []
    for rows in sets.values():
        ch = [r["choice"] for r in rows]
        if any(c is None for c in ch) or sum(1 for c in ch if c == 1) != 1:
            continue
        clean.append((np.array([[float(r[c]) for c in cols] for r in rows]), np.array([float(r["choice"]) for r in rows])))
    beta = np.zeros(len(cols))
    for _ in range(50):
        g = np.zeros(len(cols))
        info = np.zeros((len(cols), len(cols)))
        ll = 0.0
        for x, y in clean:
            u = x @ beta
            p = np.exp(u - u.max())
            p /= p.sum()
            ll += float(np.log(p[y == 1][0]))
            g += (y - p) @ x
            xc = x - p @ x
            info += (xc * p[:, None]).T @ xc
        step = np.linalg.solve(info, g)
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(info))), ll


def test_numeric_fit_matches_numpy(spark, sf0001):
    design = choice.choice_design_matrix(spark, sf0001).collect()
    cols = [
        "cloud_storage_2000gb",
        "cloud_storage_5000gb",
        "customer_support_yes",
        "cloud_services_email_video",
        "cloud_services_email_video_productivity",
        "price_n",
    ]
    beta, se, ll = _numpy_fit(design, cols)
    got = {r.term: r for r in choice.logit_fit_numeric(spark, sf0001).collect()}
    terms = [
        "cloud_storage2000gb",
        "cloud_storage5000gb",
        "customer_supportyes",
        "cloud_servicesemail, video",
        "cloud_servicesemail, video, productivity",
        "price_n",
    ]
    for t, b, s in zip(terms, beta, se):
        assert got[t].estimate == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[t].std_error == pytest.approx(s, rel=1e-6)
        assert got[t].log_likelihood == pytest.approx(ll, rel=1e-9)
    wtp = {r.term: r.wtp for r in choice.willingness_to_pay(spark, sf0001).collect()}
    for t, b in zip(terms[:5], beta[:5]):
        assert wtp[t] == pytest.approx(-b / beta[5], rel=1e-6)


def test_prediction_laws(spark, sf0001):
    probs = choice.choice_probabilities(spark, sf0001).collect()
    sums = {}
    for r in probs:
        sums[r.choice_id] = sums.get(r.choice_id, 0.0) + r.probability
    assert all(abs(v - 1) < 1e-9 for v in sums.values())
    cm = choice.choice_confusion_matrix(spark, sf0001).collect()
    assert sum(r.n for r in cm) == len(sums)
    shares = choice.scenario_shares(spark, sf0001).collect()
    per = {}
    for r in shares:
        per[r.scenario_id] = per.get(r.scenario_id, 0.0) + r.predicted_share
    assert all(abs(v - 1) < 1e-9 for v in per.values())
    rejected = {r.scenario_id for r in choice.rejected_markets(spark, sf0001).collect()}
    assert rejected and not rejected & set(per)
    up = {(r.attribute, r.from_level, r.to_level): r.value for r in choice.upgrade_value(spark, sf0001).collect()}
    for (a, f, t), v in up.items():
        assert up[(a, t, f)] == pytest.approx(-v)
    lr = choice.likelihood_ratio_test(spark, sf0001).collect()[0]
    assert lr.df == 1 and 0 <= lr.p_value <= 1
    at_zero = choice.logit_likelihood(spark, sf0001).collect()
    sizes = {}
    for r in probs:
        sizes[r.choice_id] = sizes.get(r.choice_id, 0) + 1
    assert at_zero[0].log_likelihood == pytest.approx(-sum(np.log(v) for v in sizes.values()))


def test_comparison_and_most_affected(spark, sf0001):
    comp = choice.scenario_comparison(spark, sf0001).collect()
    top = {r.scenario_id: r for r in choice.most_affected(spark, sf0001).collect()}
    for sid, r in top.items():
        rows = [c for c in comp if c.scenario_id == sid]
        best = max(rows, key=lambda c: (abs(c.percent_change), -c.alternative_id))
        assert r.alternative_id == best.alternative_id
        assert r.alternative == f"Alternative {best.alternative_id}"
    long = choice.share_comparison_long(spark, sf0001).collect()
    assert len(long) == 2 * len(comp)


def test_reach_approx_within_bounds(spark, sf001):
    exact = choice.choice_descriptives(spark, sf001).collect()[0]
    approx = choice.respondent_reach_approx(spark, sf001).collect()[0]
    assert abs(approx.n_respondents - exact.n_respondents) <= 0.02 * exact.n_respondents
    assert abs(approx.n_email_only_respondents - exact.n_email_only_respondents) <= 0.02 * exact.n_email_only_respondents
