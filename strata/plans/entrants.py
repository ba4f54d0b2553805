"""Trying out new storage plans in hypothetical markets."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.choice import LogitModel
from strata.plans.choice import NON_PRICE, PRICE_TERM, fitting_rows, rejected_markets_of, shares_of
from strata.sources import feeds
from strata.sources.tables import publish_table


def candidate_plans(model: LogitModel) -> list[dict]:
    """Every combination of the levels and prices that the model was fitted on, with its utility."""
    effect = {term.name: float(b) for term, b in zip(model.terms, model.estimate, strict=True)}
    prices = sorted({float(price.replace("p", "")) for price in model.levels["price"]})
    plans = []
    for *levels, price in itertools.product(*(model.levels[a] for a in NON_PRICE), prices):
        chosen = dict(zip(NON_PRICE, levels, strict=True))
        utility = sum(effect.get(a + level, 0.0) for a, level in chosen.items()) + effect[PRICE_TERM.name] * price
        plans.append({**chosen, "price_n": price, "utility": utility})
    return plans


def ranked_entrants(markets: DataFrame, model: LogitModel) -> DataFrame:
    """Share and expected revenue of each candidate plan as one more product of each market that can be scored.

    The products of a market stay as they are, so each market is scored once: what they
    weigh together decides the share that a newcomer of any utility takes.
    """
    products = shares_of(markets, model)
    weight = products.groupBy("scenario_id").agg(F.max("utility").alias("top"), F.max_by("predicted_share", "utility").alias("share"))
    weight = weight.select("scenario_id", (F.col("top") - F.log("share")).alias("weight"))
    plans = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in plan.items())) for plan in candidate_plans(model)))
    tried = weight.select("scenario_id", "weight", F.inline(plans)).withColumn("entrant_share", 1 / (1 + F.exp(F.col("weight") - F.col("utility"))))
    tried = tried.withColumn("expected_revenue", F.col("entrant_share") * F.col("price_n"))
    best_first = Window.partitionBy("scenario_id").orderBy(F.desc("expected_revenue"))
    return tried.select(
        "scenario_id", *NON_PRICE, "price_n", "entrant_share", "expected_revenue", F.rank().over(best_first).alias("revenue_rank")
    )


def entrant_design(spark: SparkSession, data_dir: str, prefix: str = "entrant_") -> DataFrame:
    """Rank every possible plan as a newcomer in every market by expected revenue.

    Writes the ranked plans, the best of each market, and the markets that cannot be scored
    with the reason, as tables named ``prefix`` + result. Returns the ranked plans.
    """
    markets = feeds.market_scenarios(spark, data_dir)
    model = fitting_rows(feeds.choice_answers(spark, data_dir)).fit("numeric")
    publish_table(rejected_markets_of(markets, model.levels), prefix + "rejected_markets")
    ranked = publish_table(ranked_entrants(markets, model), prefix + "plans")
    publish_table(ranked.where("revenue_rank = 1"), prefix + "best_plans")
    return ranked
