"""Newcomers in markets, against scoring each market again with the newcomer in it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import choice, entrants
from strata.sources import feeds


def test_shares_equal_full_rescoring(spark, sf0001):
    ranked = entrants.entrant_design(spark, sf0001, prefix="entrants_test_").collect()
    markets = feeds.market_scenarios(spark, sf0001)
    model = choice._study(spark, sf0001).fit("numeric")
    scored = {r.scenario_id for r in choice.shares_of(markets, model).select("scenario_id").distinct().collect()}
    plans = entrants.candidate_plans(model)
    assert len(ranked) == len(scored) * len(plans) and {r.scenario_id for r in ranked} == scored
    for plan in plans[::9]:
        newcomer = markets.select("scenario_id").distinct().select(
            "scenario_id", F.lit(-1).cast("long").alias("alternative_id"), *(F.lit(plan[c]).alias(c) for c in [*choice.NON_PRICE, "price_n"])
        )
        again = choice.shares_of(markets.unionByName(newcomer), model).where("alternative_id = -1").collect()
        share = {r.scenario_id: r.predicted_share for r in again}
        same = [r for r in ranked if all(r[c] == plan[c] for c in [*choice.NON_PRICE, "price_n"])]
        assert {r.scenario_id: r.entrant_share for r in same} == pytest.approx(share)
    for market in scored:
        revenue = {r.revenue_rank: r.expected_revenue for r in ranked if r.scenario_id == market}
        values = [r.entrant_share * r.price_n for r in ranked if r.scenario_id == market]
        assert all(rank == 1 + sum(v > value for v in values) for rank, value in revenue.items())
    assert spark.table("entrants_test_best_plans").select("scenario_id").distinct().count() == len(scored)
    assert spark.table("entrants_test_rejected_markets").count() == choice.rejected_markets(spark, sf0001).count() > 0
