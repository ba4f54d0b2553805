"""Conditional logit on long-format choice data.

Data layout: one row per alternative of a choice set, with a 0/1 ``choice``.
Categorical attributes are dummy-coded against a baseline level; numeric terms
pass through. The model shares one coefficient vector across alternatives and
normalizes within each set:

    P(i in s) = exp(x_i . b) / sum_{j in s} exp(x_j . b)

Fitting is Newton's method over counted kinds of choice set (see
:mod:`strata.operators.choice_sets`). Only gradients, information matrices and
log-likelihoods reach the driver.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.choice_sets import count_sets, fit_side_by_side
from strata.operators.spread import tasks_for

MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Term:
    """One model term: a dummy for ``attribute == level``, or a numeric column."""

    name: str
    column: str
    attribute: str | None = None
    level: str | None = None

    def value(self) -> Column:
        if self.attribute is None:
            return F.col(self.column).cast("double")
        return (F.col(self.attribute) == F.lit(self.level)).cast("double")


@dataclass
class LogitModel:
    terms: list[Term]
    estimate: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    iterations: int
    levels: dict[str, list[str]] = field(default_factory=dict)

    def coefficient(self, name: str) -> float:
        for t, b in zip(self.terms, self.estimate):
            if t.name == name:
                return float(b)
        raise KeyError(name)

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))


def dummy_column_name(attribute: str, level: str) -> str:
    """Column name of a dummy: attribute, '_', level with non-alphanumerics as '_'."""
    return f"{attribute}_{re.sub(r'[^0-9A-Za-z]+', '_', level).strip('_')}"


def levels_of(df: DataFrame, attributes: dict[str, str]) -> DataFrame:
    """Distinct levels per attribute with 1-based codes, the baseline first.

    ``attributes`` maps each attribute column to its baseline. One row per
    (attribute, level): code (baseline 1, then byte order), is_baseline, n_rows.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("attribute"), F.col(a).alias("level"))
                    for a in attributes
                ]
            )
        ).alias("_al")
    ).select("_al.attribute", "_al.level")
    counts = long.groupBy("attribute", "level").agg(F.count(F.lit(1)).alias("n_rows"))
    baseline = F.create_map(*[x for a, b in attributes.items() for x in (F.lit(a), F.lit(b))])
    is_base = F.col("level") == baseline[F.col("attribute")]
    order = Window.partitionBy("attribute").orderBy(F.when(is_base, 0).otherwise(1), F.col("level"))
    return counts.select(
        "attribute",
        "level",
        F.row_number().over(order).cast("int").alias("code"),
        F.coalesce(is_base, F.lit(False)).alias("is_baseline"),
        F.col("n_rows").cast("bigint"),
    )


def collect_levels(df: DataFrame, attributes: dict[str, str]) -> dict[str, list[str]]:
    """Level lists per attribute, baseline first, then byte order. Model-sized.

    Raises when a baseline is absent or an attribute has implausibly many levels.
    """
    rows = (
        levels_of(df, attributes)
        .where(F.col("level").isNotNull())
        .select("attribute", "level", "code")
        .limit(MAX_LEVELS * len(attributes) + 1)
        .collect()
    )
    if len(rows) > MAX_LEVELS * len(attributes):
        raise ValueError("too many distinct levels for a categorical attribute")
    out: dict[str, list[tuple[int, str]]] = {a: [] for a in attributes}
    for r in rows:
        out[r.attribute].append((r.code, r.level))
    levels = {a: [lv for _, lv in sorted(v)] for a, v in out.items()}
    for a, base in attributes.items():
        if base not in levels[a]:
            raise ValueError(f"baseline level {base!r} of {a!r} does not occur in the data")
    return levels


def dummy_terms(levels: dict[str, list[str]]) -> list[Term]:
    """Terms for every non-baseline level (the first level of each list is the baseline)."""
    terms = []
    for attribute, lv in levels.items():
        for level in lv[1:]:
            terms.append(Term(attribute + level, dummy_column_name(attribute, level), attribute, level))
    return terms


def design(df: DataFrame, terms: list[Term], keep: list[str]) -> DataFrame:
    """``keep`` columns plus one double column per term."""
    return df.select(*keep, *[t.value().alias(t.column) for t in terms])


def clean_sets(df: DataFrame, set_col: str, choice_col: str) -> DataFrame:
    """Exact repeated rows once; keep sets with no NULL choice and exactly one chosen row.

    Rows are hash-partitioned by the set id once, to more tasks the more rows there are. The de-duplication and the
    per-set checks both reuse that partitioning, and so do the per-set windows
    of every later fitting step.
    """
    deduped = df.repartition(tasks_for(df), set_col).dropDuplicates()
    w = Window.partitionBy(set_col)
    checked = deduped.withColumns(
        {
            "_n_null": F.sum(F.col(choice_col).isNull().cast("int")).over(w),
            "_n_chosen": F.sum((F.col(choice_col) == 1).cast("int")).over(w),
        }
    )
    return checked.where((F.col("_n_null") == 0) & (F.col("_n_chosen") == 1)).drop("_n_null", "_n_chosen")


def _utility(terms: list[Term], beta: np.ndarray) -> Column:
    u = F.lit(0.0)
    for t, b in zip(terms, beta):
        u = u + F.col(t.column) * F.lit(float(b))
    return u


def probabilities(df: DataFrame, terms: list[Term], beta: np.ndarray, set_col: str) -> DataFrame:
    """Adds ``utility`` and ``probability`` (softmax within each set, max-shifted)."""
    from strata.operators.relational import group_softmax

    return group_softmax(df.withColumn("utility", _utility(terms, beta)), set_col, "utility", "probability")


def likelihood_parts(
    df: DataFrame, terms: list[Term], beta: np.ndarray, set_col: str, choice_col: str
) -> tuple[float, np.ndarray, np.ndarray, int]:
    """Log-likelihood, gradient and information matrix at ``beta``, in one aggregate.

    LL = sum_s ln p_chosen; gradient = sum (y - p) x; information =
    sum_s sum_i p_i (x_i - xbar_s)(x_i - xbar_s)^T with xbar_s = sum_i p_i x_i.
    """
    k = len(terms)
    w = Window.partitionBy(set_col)
    probs = probabilities(df, terms, beta, set_col)
    cols = [t.column for t in terms]
    centred = probs.select(
        F.col(choice_col).cast("double").alias("_y"),
        "probability",
        F.log("probability").alias("_lp"),
        *[(F.col(c) - F.sum(F.col("probability") * F.col(c)).over(w)).alias(f"_d{i}") for i, c in enumerate(cols)],
        *[F.col(c).alias(f"_x{i}") for i, c in enumerate(cols)],
    )
    aggs = [F.sum(F.when(F.col("_y") == 1, F.col("_lp"))).alias("ll"), F.sum("_y").alias("n_sets")]
    for i in range(k):
        aggs.append(F.sum((F.col("_y") - F.col("probability")) * F.col(f"_x{i}")).alias(f"g{i}"))
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col("probability") * F.col(f"_d{i}") * F.col(f"_d{j}")).alias(f"h{i}_{j}"))
    row = centred.agg(*aggs).collect()[0]
    grad = np.array([row[f"g{i}"] or 0.0 for i in range(k)])
    info = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            info[i, j] = info[j, i] = row[f"h{i}_{j}"] or 0.0
    return float(row["ll"] or 0.0), grad, info, int(row["n_sets"] or 0)


def fit_logits(df: DataFrame, models: list[list[Term]], set_col: str = "choice_id", choice_col: str = "choice") -> list[LogitModel]:
    """Maximum-likelihood conditional logits on the same choices, one for each list of terms.

    ``df`` holds one row per alternative with a 0/1 choice and one column per term. It is
    read once, to count equal choice sets; the fits run side by side on the counts.
    """
    columns = list(dict.fromkeys(t.column for terms in models for t in terms))
    kinds = count_sets(df, columns, set_col, choice_col)
    kinds = kinds.withColumn("weights", F.array_repeat(F.col("n").cast("double"), len(models)))
    used = [[columns.index(t.column) for t in terms] for terms in models]
    fits = fit_side_by_side(kinds, used, len(columns))
    return [LogitModel(terms, *fit) for terms, fit in zip(models, fits, strict=True)]


# ----------------------------------------------------------------- distributions


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper-tail probability of a chi-squared variable with ``df`` degrees of freedom.

    Two more degrees add one term to the tail, starting from a normal tail (one
    degree) or an exponential one (two).
    """
    if x <= 0:
        return 1.0
    half = x / 2
    shape, tail = (0.5, math.erfc(math.sqrt(half))) if df % 2 else (1.0, math.exp(-half))
    while shape < df / 2:
        tail += math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        shape += 1
    return min(tail, 1.0)


def _beta_fraction(a: float, b: float, x: float, depth: int) -> float:
    """1 / (1 + d1 / (1 + d2 / ...)) of the incomplete beta function, from the ``depth``-th term inwards."""
    rest = 0.0
    for n in range(depth, 0, -1):
        m, at = n // 2, a + n
        if n % 2:
            share = -(a + m) * (a + b + m) / ((at - 1) * at)
        else:
            share = m * (b - m) / ((at - 1) * at)
        rest = share * x / (1 + rest)
    return 1 / (1 + rest)


def betainc_regularized(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function by its continued fraction, deepened until it settles."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # the fraction converges fast on the other side
        return 1 - betainc_regularized(b, a, 1 - x)
    depth, value = 32, _beta_fraction(a, b, x, 16)
    while abs((better := _beta_fraction(a, b, x, depth)) - value) > 1e-14 * abs(better) and depth < 1 << 20:
        depth, value = 2 * depth, better
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    return math.exp(scale + a * math.log(x) + b * math.log1p(-x)) * better / a


def f_sf(x: float, d1: float, d2: float) -> float:
    """Upper-tail probability of an F(d1, d2) variable."""
    if x <= 0:
        return 1.0
    return betainc_regularized(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * x))
