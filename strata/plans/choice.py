"""Choice modelling jobs over the stated-choice experiment and market scenarios.

Flow: read the long-format answers, keep clean choice sets, dummy-code the
attributes against their baselines, fit two conditional logits (price as
categories, price as a number), compare them, predict choices, score markets,
apply scenario edits and value attribute levels in money.

Only model-sized values reach the driver: level lists, coefficients and their
covariance. Everything row-shaped stays a DataFrame.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.expressions import percent_change, strip_prefix_number
from strata.operators import choice as logit
from strata.operators.crosstab import counts_with_zeros, observed_levels
from strata.operators.profile import summary_stats
from strata.operators.relational import group_argmax
from strata.operators.spread import tasks_for
from strata.sources import feeds
from strata.sources.tables import write_table

# Baseline level of each attribute of the experiment.
BASELINES = {
    "cloud_storage": "30gb",
    "customer_support": "no",
    "cloud_services": "email",
    "price": "p6",
}
NON_PRICE = ["cloud_storage", "customer_support", "cloud_services"]
PRICE_TERM = logit.Term("price_n", "price_n")
KEEP = ["respondent_id", "choice_id", "alternative_id", "choice"]
TIE_TOLERANCE = 1e-12


def with_price_n(df: DataFrame) -> DataFrame:
    return df.withColumn("price_n", strip_prefix_number("price", "p"))


@dataclass
class FittedStudy:
    """Clean fitting rows (design columns for both models), the level lists and the clean answers behind the rows."""

    rows: DataFrame
    levels: dict[str, list[str]]
    clean: DataFrame

    def terms(self, kind: str) -> list[logit.Term]:
        if kind == "categorical":
            return logit.dummy_terms(self.levels)
        if kind == "numeric":
            return logit.dummy_terms({a: self.levels[a] for a in NON_PRICE}) + [PRICE_TERM]
        raise ValueError(kind)

    def fit(self, *kinds: str) -> logit.LogitModel | list[logit.LogitModel]:
        """The model of one kind, or those of several, fitted together."""
        models = logit.fit_logits(self.rows, [self.terms(kind) for kind in kinds])
        for model in models:
            model.levels = self.levels
        return models if len(kinds) > 1 else models[0]


def fitting_rows(answers: DataFrame, keep: bool = False) -> FittedStudy:
    """Clean sets (copies once, no NULL choice, one chosen row) with every design column.

    With ``keep``, the clean answers are shuffled once and persisted as they lie, which saves
    every later step its own shuffle; the caller unpersists ``clean``.
    """
    clean = logit.clean_sets(answers, "choice_id", "choice")
    if keep:
        clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    levels = logit.collect_levels(clean, BASELINES)
    all_terms = logit.dummy_terms(levels) + [PRICE_TERM]
    rows = logit.design(with_price_n(clean), all_terms, KEEP)
    return FittedStudy(rows, levels, clean)


def _study(spark: SparkSession, data_dir: str) -> FittedStudy:
    return fitting_rows(feeds.choice_answers(spark, data_dir))


# ---------------------------------------------------------------- descriptive jobs


def choice_descriptives_of(answers: DataFrame) -> DataFrame:
    chosen = F.col("choice") == 1
    email_only = (F.col("cloud_services") == "email") & chosen
    out = answers.agg(
        F.avg(strip_prefix_number("price", "p")).alias("mean_price_n"),
        F.count_if((F.col("cloud_storage") == "30gb") & chosen).cast("bigint").alias("n_30gb_chosen"),
        F.count_distinct("respondent_id").cast("bigint").alias("n_respondents"),
        F.count_distinct(F.when(email_only, F.col("respondent_id"))).cast("bigint").alias("n_email_only_respondents"),
    )
    return out.withColumn(
        "pct_email_only",
        F.try_divide(F.col("n_email_only_respondents") * 100.0, F.nullif(F.col("n_respondents"), F.lit(0))),
    )


def choice_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean numeric price, times 30gb was chosen, share of respondents choosing email only."""
    return choice_descriptives_of(feeds.choice_answers(spark, data_dir))


def respondent_reach_approx_of(answers: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ distinct counts: mergeable per-task sketches, so skew costs nothing.

    Two percent is five times the default standard deviation.
    """
    email_only = (F.col("cloud_services") == "email") & (F.col("choice") == 1)
    out = answers.agg(
        F.approx_count_distinct("respondent_id", rsd).cast("bigint").alias("n_respondents"),
        F.approx_count_distinct(F.when(email_only, F.col("respondent_id")), rsd)
        .cast("bigint")
        .alias("n_email_only_respondents"),
    )
    return out.withColumn(
        "pct_email_only",
        F.try_divide(F.col("n_email_only_respondents") * 100.0, F.nullif(F.col("n_respondents"), F.lit(0))),
    )


def respondent_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct respondents, overall and among email-only choosers."""
    return respondent_reach_approx_of(feeds.choice_answers(spark, data_dir))


def choice_set_audit_of(answers: DataFrame) -> DataFrame:
    # Dealt out first, as several distinct counts multiply the rows that they group.
    rows = answers.select("choice_id", "alternative_id", "respondent_id", "choice")
    per_set = rows.repartition(tasks_for(answers), "choice_id").groupBy("choice_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("alternative_id").cast("bigint").alias("n_alternatives"),
        F.count_distinct("respondent_id").cast("bigint").alias("n_respondents"),
        F.count_distinct(F.when(F.col("choice") == 1, F.col("alternative_id"))).cast("bigint").alias("n_chosen"),
        F.count_if(F.col("choice").isNull()).cast("bigint").alias("n_null_choice"),
    )
    odd = (
        (F.col("n_rows") > F.col("n_alternatives"))
        | (F.col("n_respondents") > 1)
        | (F.col("n_chosen") != 1)
        | (F.col("n_null_choice") > 0)
        | (F.col("n_alternatives") != 3)
    )
    return per_set.where(odd)


def choice_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choice sets that break the design: copies, several respondents, not one choice, NULLs, size."""
    return choice_set_audit_of(feeds.choice_answers(spark, data_dir))


def attribute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute's levels with 1-based codes, the baseline first."""
    answers = feeds.choice_answers(spark, data_dir)
    logit.collect_levels(answers, BASELINES)
    return logit.levels_of(answers, BASELINES)


def choice_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct choice row as 0/1 terms for non-baseline levels plus numeric price."""
    answers = feeds.choice_answers(spark, data_dir)
    answers = answers.repartition(tasks_for(answers), "choice_id", "alternative_id").dropDuplicates()
    levels = logit.collect_levels(answers, BASELINES)
    return logit.design(with_price_n(answers), logit.dummy_terms(levels) + [PRICE_TERM], KEEP)


def observed_choice_of(answers: DataFrame) -> DataFrame:
    return answers.where(F.col("choice") == 1).select("respondent_id", "choice_id", "alternative_id").distinct()


def observed_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen alternative of every choice set as recorded."""
    return observed_choice_of(feeds.choice_answers(spark, data_dir))


def choice_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column minimum, interpolated quartiles, mean, maximum and missing count."""
    answers = feeds.choice_answers(spark, data_dir)
    return summary_stats(
        answers,
        numeric=["respondent_id", "choice_id", "alternative_id", "choice"],
        text=["cloud_storage", "customer_support", "cloud_services", "price"],
    )


# ---------------------------------------------------------------- model fits


def coefficient_table(model: logit.LogitModel, spark: SparkSession) -> DataFrame:
    se = model.std_errors()
    rows = []
    for t, b, s in zip(model.terms, model.estimate, se):
        z = float(b / s) if s > 0 else None
        p = logit.normal_two_sided_p(z) if z is not None else None
        rows.append((t.name, float(b), float(s), z, p, float(model.log_likelihood)))
    return spark.createDataFrame(
        rows,
        "term string, estimate double, std_error double, z_value double, p_value double, log_likelihood double",
    )


def logit_fit_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional logit on storage, support, services and price as categories."""
    return coefficient_table(_study(spark, data_dir).fit("categorical"), spark)


def logit_fit_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional logit on the three categorical attributes and a linear numeric price."""
    return coefficient_table(_study(spark, data_dir).fit("numeric"), spark)


def logit_likelihood(spark: SparkSession, data_dir: str, coefficients: dict[str, float] | None = None) -> DataFrame:
    """Log-likelihood, gradient and information matrix of the numeric-price logit at given values."""
    study = _study(spark, data_dir)
    terms = study.terms("numeric")
    beta = np.array([float((coefficients or {}).get(t.name, 0.0)) for t in terms])
    ll, grad, info, _ = logit.likelihood_parts(study.rows, terms, beta, "choice_id", "choice")
    rows = [(t.name, float(grad[i]), [float(x) for x in info[i]], ll) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, "term string, gradient double, information array<double>, log_likelihood double")


def likelihood_ratio_of(cat: logit.LogitModel, num: logit.LogitModel, spark: SparkSession) -> DataFrame:
    df = len(cat.terms) - len(num.terms)
    stat = 2.0 * abs(cat.log_likelihood - num.log_likelihood)
    p = logit.chi2_sf(stat, abs(df)) if df != 0 else None
    return spark.createDataFrame(
        [(float(cat.log_likelihood), float(num.log_likelihood), int(df), float(stat), p)],
        "ll_categorical double, ll_numeric double, df int, statistic double, p_value double",
    )


def likelihood_ratio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood ratio test of the numeric-price logit against the categorical-price logit."""
    study = _study(spark, data_dir)
    return likelihood_ratio_of(*study.fit("categorical", "numeric"), spark)


# ---------------------------------------------------------------- prediction


def probabilities_of(study: FittedStudy, model: logit.LogitModel) -> DataFrame:
    return logit.probabilities(study.rows, model.terms, model.estimate, "choice_id")


def choice_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every alternative of every fitted set under the numeric-price logit."""
    study = _study(spark, data_dir)
    return probabilities_of(study, study.fit("numeric")).select("choice_id", "alternative_id", "probability")


def predicted_of(probs: DataFrame) -> DataFrame:
    """Most probable alternative per set; near-equal probabilities go to the lowest id."""
    w = Window.partitionBy("choice_id")
    top = probs.withColumn("_pmax", F.max("probability").over(w))
    cand = top.where(F.col("probability") >= F.col("_pmax") * (1 - TIE_TOLERANCE))
    best = cand.groupBy("choice_id").agg(
        F.min_by(F.struct("alternative_id", "probability"), F.col("alternative_id")).alias("_b")
    )
    return best.select(
        "choice_id",
        F.col("_b.alternative_id").alias("predicted_alternative"),
        F.col("_b.probability").alias("probability"),
    )


def predicted_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable alternative per fitted choice set under the numeric-price logit."""
    study = _study(spark, data_dir)
    return predicted_of(probabilities_of(study, study.fit("numeric")))


def choice_probability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities in wide form: one row per fitted set, one column per alternative 1..3."""
    study = _study(spark, data_dir)
    probs = probabilities_of(study, study.fit("numeric"))
    wide = probs.groupBy("choice_id").pivot("alternative_id", [1, 2, 3]).agg(F.first("probability"))
    return wide.select(
        "choice_id", *[F.col(str(a)).cast("double").alias(f"prob_{a}") for a in (1, 2, 3)]
    )


def confusion_of(study: FittedStudy, model: logit.LogitModel) -> DataFrame:
    probs = probabilities_of(study, model)
    predicted = predicted_of(probs)
    observed = study.rows.where(F.col("choice") == 1).select(
        "choice_id", F.col("alternative_id").alias("observed_alternative")
    )
    pairs = observed.join(predicted, "choice_id")
    alts = sorted(observed_levels(study.rows, "alternative_id"))
    return counts_with_zeros(pairs, ["observed_alternative", "predicted_alternative"], [alts, alts])


def choice_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample confusion matrix of observed against predicted alternatives."""
    study = _study(spark, data_dir)
    return confusion_of(study, study.fit("numeric"))


# ---------------------------------------------------------------- market scenarios


def market_validity(markets: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Per market: whether every product has known levels and no missing value, with reasons."""
    unseen = F.lit(False)
    missing = F.col("price_n").isNull()
    for a in NON_PRICE:
        unseen = unseen | (F.col(a).isNotNull() & ~F.col(a).isin(levels[a]))
        missing = missing | F.col(a).isNull()
    per_product = markets.select(
        "scenario_id", unseen.alias("_unseen"), missing.alias("_missing")
    )
    return per_product.groupBy("scenario_id").agg(
        F.max(F.col("_unseen").cast("int")).cast("boolean").alias("has_unseen_level"),
        F.max(F.col("_missing").cast("int")).cast("boolean").alias("has_missing_value"),
    )


def rejected_markets_of(markets: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    v = market_validity(markets, levels)
    reason = F.concat_ws(
        ", ",
        F.when(F.col("has_unseen_level"), F.lit("unseen level")),
        F.when(F.col("has_missing_value"), F.lit("missing value")),
    )
    return v.where(F.col("has_unseen_level") | F.col("has_missing_value")).select("scenario_id", reason.alias("reason"))


def shares_of(markets: DataFrame, model: logit.LogitModel) -> DataFrame:
    """Utility and predicted share of each product of every valid market."""
    valid = market_validity(markets, model.levels).where(~F.col("has_unseen_level") & ~F.col("has_missing_value"))
    scored = markets.join(valid.select("scenario_id"), "scenario_id", "left_semi")
    design = logit.design(scored, model.terms, ["scenario_id", "alternative_id"])
    probs = logit.probabilities(design, model.terms, model.estimate, "scenario_id")
    return probs.select(
        "scenario_id", "alternative_id", "utility", F.col("probability").alias("predicted_share")
    )


def scenario_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted market share of each product in each valid hypothetical market."""
    model = _study(spark, data_dir).fit("numeric")
    return shares_of(feeds.market_scenarios(spark, data_dir), model)


def rejected_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets that cannot be scored, with the reason (unseen level or missing value)."""
    model = _study(spark, data_dir).fit("numeric")
    return rejected_markets_of(feeds.market_scenarios(spark, data_dir), model.levels)


def apply_edits(markets: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Markets with edits applied (highest change_id wins per cell) and the edited market ids.

    Edits naming a product the market lacks are ignored.
    """
    applied = changes.join(markets.select("scenario_id", "alternative_id"), ["scenario_id", "alternative_id"], "left_semi")
    per_product = applied.groupBy("scenario_id", "alternative_id").agg(
        *[
            F.max_by(F.col("new_value"), F.when(F.col("attribute") == a, F.col("change_id"))).alias(f"_new_{a}")
            for a in NON_PRICE + ["price_n"]
        ]
    )
    edited = markets.join(per_product, ["scenario_id", "alternative_id"], "left")
    new_cols = {a: F.coalesce(F.col(f"_new_{a}"), F.col(a)) for a in NON_PRICE}
    new_cols["price_n"] = F.when(F.col("_new_price_n").isNotNull(), F.col("_new_price_n").try_cast("double")).otherwise(
        F.col("price_n")
    )
    after = edited.withColumns(new_cols).select(*markets.columns)
    return after, applied.select("scenario_id").distinct()


def comparison_of(markets: DataFrame, changes: DataFrame, model: logit.LogitModel) -> DataFrame:
    after, edited_ids = apply_edits(markets, changes)
    before_s = shares_of(markets, model)
    after_s = shares_of(after, model).select(
        "scenario_id", "alternative_id", F.col("predicted_share").alias("predicted_share_new")
    )
    compared = before_s.join(edited_ids, "scenario_id", "left_semi")
    return compared.join(after_s, ["scenario_id", "alternative_id"], "inner").select(
        "scenario_id",
        "alternative_id",
        "predicted_share",
        "predicted_share_new",
        percent_change("predicted_share_new", "predicted_share").alias("percent_change"),
    )


def _comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _study(spark, data_dir).fit("numeric")
    return comparison_of(feeds.market_scenarios(spark, data_dir), feeds.scenario_changes(spark, data_dir), model)


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply attribute edits to markets, rescore, and compare shares before and after."""
    return _comparison(spark, data_dir)


def most_affected_of(comparison: DataFrame) -> DataFrame:
    scored = comparison.withColumn("_abs", F.abs("percent_change"))
    best = group_argmax(scored, "scenario_id", "_abs", "alternative_id", ["alternative_id", "percent_change"])
    return best.select(
        "scenario_id",
        "alternative_id",
        F.concat(F.lit("Alternative "), F.col("alternative_id").cast("string")).alias("alternative"),
        "percent_change",
        F.abs(F.col("percent_change")).alias("max_abs_change"),
    )


def most_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edited market, the product whose share moves most in relative terms."""
    return most_affected_of(_comparison(spark, data_dir))


def share_comparison_long_of(comparison: DataFrame) -> DataFrame:
    labelled = comparison.withColumn(
        "alternative", F.concat(F.lit("Alternative "), F.col("alternative_id").cast("string"))
    )
    return labelled.unpivot(
        ["scenario_id", "alternative"], ["predicted_share", "predicted_share_new"], "share", "value"
    )


def share_comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after shares, one row per bar of a grouped bar chart."""
    return share_comparison_long_of(_comparison(spark, data_dir))


# ---------------------------------------------------------------- money values


def wtp_of(model: logit.LogitModel, spark: SparkSession) -> DataFrame:
    b_price = model.coefficient(PRICE_TERM.name)
    rows = [
        (t.name, (-float(b) / b_price) if b_price != 0 else None)
        for t, b in zip(model.terms, model.estimate)
        if t.name != PRICE_TERM.name
    ]
    return spark.createDataFrame(rows, "term string, wtp double")


def willingness_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money value per month of each non-price level against its baseline."""
    return wtp_of(_study(spark, data_dir).fit("numeric"), spark)


def upgrade_of(model: logit.LogitModel, spark: SparkSession) -> DataFrame:
    b_price = model.coefficient(PRICE_TERM.name)
    beta = {t.name: float(b) for t, b in zip(model.terms, model.estimate)}
    rows = []
    for a in NON_PRICE:
        levels = model.levels[a]
        for lo, hi in itertools.permutations(levels, 2):
            b_from = beta.get(a + lo, 0.0)
            b_to = beta.get(a + hi, 0.0)
            rows.append((a, lo, hi, (-(b_to - b_from) / b_price) if b_price != 0 else None))
    return spark.createDataFrame(rows, "attribute string, from_level string, to_level string, value double")


def upgrade_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money value per month of moving between two levels of one attribute."""
    return upgrade_of(_study(spark, data_dir).fit("numeric"), spark)


# ---------------------------------------------------------------- whole job


def choice_study(spark: SparkSession, data_dir: str, prefix: str = "choice_") -> DataFrame:
    """The whole choice job, from the input tables to written result tables.

    Fits both models once, writes every result as a table named ``prefix`` +
    result, and returns both coefficient tables.
    """
    answers = feeds.choice_answers(spark, data_dir)
    markets = feeds.market_scenarios(spark, data_dir)
    changes = feeds.scenario_changes(spark, data_dir)
    study = fitting_rows(answers, keep=True)
    try:
        cat, num = study.fit("categorical", "numeric")
        coefficients = coefficient_table(cat, spark).select(F.lit("categorical").alias("model"), "*").unionByName(
            coefficient_table(num, spark).select(F.lit("numeric").alias("model"), "*")
        )
        probs = probabilities_of(study, num)
        comparison = comparison_of(markets, changes, num)
        results = {
            "descriptives": choice_descriptives_of(answers),
            "set_audit": choice_set_audit_of(answers),
            "attribute_levels": logit.levels_of(answers, BASELINES),
            "coefficients": coefficients,
            "likelihood_ratio_test": likelihood_ratio_of(cat, num, spark),
            "probabilities": probs.select("choice_id", "alternative_id", "probability"),
            "predicted": predicted_of(probs),
            "observed": observed_choice_of(answers),
            "confusion_matrix": confusion_of(study, num),
            "scenario_shares": shares_of(markets, num),
            "rejected_markets": rejected_markets_of(markets, num.levels),
            "scenario_comparison": comparison,
            "most_affected": most_affected_of(comparison),
            "willingness_to_pay": wtp_of(num, spark),
            "upgrade_value": upgrade_of(num, spark),
        }
        for name, df in results.items():
            write_table(df, prefix + name)
    finally:
        study.clean.unpersist()
    return spark.table(prefix + "coefficients")
