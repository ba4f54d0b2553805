"""Conditional logits fitted on counted choice sets.

What a choice set adds to a likelihood depends on its alternatives and on which was chosen,
not on who was asked. Sets are therefore packed into one row each and equal ones counted, and
every Newton step reads only the counts. Several models are fitted side by side, each
with its own terms and its own weight for every kind of set (as in cross-validation), so they
share one pass a step. One row of sums from each task reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-12


def count_sets(rows: DataFrame, columns: list[str], set_col: str, choice_col: str, order_col: str | None = None, by: Column | None = None) -> DataFrame:
    """Kinds of choice set: (terms, chosen, n, by), with the values of ``columns`` of all alternatives end to end.

    ``rows`` has one row per alternative, and one chosen row in each set. Alternatives follow
    ``order_col``; without it the chosen one comes first and the rest in the order of their
    terms, which finds more equal sets. ``by`` (constant in a set) separates kinds. Sets
    with a missing term are left out.
    """
    terms = F.array(*(F.col(c).cast("double") for c in columns))
    order = F.col(order_col) if order_col else 1 - F.col(choice_col)
    alternative = F.struct(order.alias("order"), terms.alias("terms"), F.col(choice_col).alias("choice"))
    sets = rows.groupBy(set_col).agg(
        F.sort_array(F.collect_list(alternative)).alias("all"), F.min(by if by is not None else F.lit(0)).alias("by")
    )
    chosen = F.array_position(F.transform("all", lambda a: a["choice"].cast("int")), 1) - 1
    packed = sets.select(F.flatten(F.transform("all", lambda a: a["terms"])).alias("terms"), chosen.cast("int").alias("chosen"), "by")
    complete = F.forall("terms", lambda x: x.isNotNull())
    return packed.where(complete).groupBy("terms", "chosen", "by").agg(F.count("*").alias("n"))


def _sets_by_size(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, terms by row, alternative and column) for each number of alternatives."""
    column = batch.column("terms")
    values, length = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    start = np.cumsum(length) - length
    for size in np.unique(length).tolist():
        rows = np.flatnonzero(length == size)
        yield rows, values[start[rows, None] + np.arange(size)].reshape(len(rows), -1, width)


def _log_probabilities(terms: np.ndarray, beta: np.ndarray) -> np.ndarray:
    utility = terms @ beta
    utility -= utility.max(axis=1, keepdims=True)
    return utility - np.log(np.exp(utility).sum(axis=1, keepdims=True))


def likelihoods(kinds: DataFrame, betas: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(log-likelihood, gradient, information matrix) of each model at its row of ``betas``.

    ``kinds`` has one weight per model in ``weights``.
    """
    models, width = betas.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, 1 + width + width * width))
        for batch in batches:
            weights = batch.column("weights").flatten().to_numpy().reshape(-1, models)
            chosen = batch.column("chosen").to_numpy()
            for rows, terms in _sets_by_size(batch, width):
                at = np.arange(len(rows)), chosen[rows]
                for model, beta in enumerate(betas):
                    weight = weights[rows, model]
                    logs = _log_probabilities(terms, beta)
                    shares = np.exp(logs)
                    mean = np.einsum("sa,saw->sw", shares, terms)
                    apart = (terms - mean[:, None]).reshape(-1, width)
                    total[model, 0] += weight @ logs[at]
                    total[model, 1 : width + 1] += weight @ (terms[at] - mean)
                    total[model, width + 1 :] += (apart.T @ (apart * (weight[:, None] * shares).reshape(-1, 1))).ravel()
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    parts = kinds.select("terms", "chosen", "weights").mapInArrow(run, "sums array<double>").collect()
    total = sum((np.array(part.sums) for part in parts), np.zeros(models * (1 + width + width * width))).reshape(models, -1)
    return total[:, 0], total[:, 1 : width + 1], total[:, width + 1 :].reshape(models, width, width)


def fit_side_by_side(
    kinds: DataFrame, models: list[list[int]], width: int, max_iter: int = 100, tol: float = 1e-10
) -> list[tuple[np.ndarray, np.ndarray, float, int]]:
    """(estimates, covariance, log-likelihood, steps) of each model by Newton's method from zero.

    A model is the list of the columns that it uses; ``kinds`` is as for ``likelihoods``. A
    step that lowers a model's likelihood is halved. Raises if a term of a model does not
    vary, or if ``max_iter`` passes are not enough.
    """
    kinds = kinds.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        beta, scale, steps = np.zeros((len(models), width)), np.ones(len(models)), np.zeros((len(models), width))
        value, gradient, information = likelihoods(kinds, beta)
        results: dict[int, tuple] = {}

        def aim(model: int) -> None:
            used = models[model]
            try:
                steps[model, used] = np.linalg.solve(information[model][np.ix_(used, used)], gradient[model, used])
            except np.linalg.LinAlgError as error:
                raise ValueError("information matrix is singular; a term does not vary") from error
            scale[model] = 1.0

        for model in range(len(models)):
            aim(model)
        for turn in range(1, max_iter + 1):
            tried = beta + scale[:, None] * steps
            new_value, new_gradient, new_information = likelihoods(kinds, tried)
            for model in set(range(len(models))) - set(results):
                before = value[model]
                if new_value[model] < before - 1e-12 * abs(before) and scale[model] >= 1e-8:
                    scale[model] /= 2
                    continue
                moved = np.abs(tried[model] - beta[model]).max(initial=0)
                beta[model], value[model] = tried[model], new_value[model]
                gradient[model], information[model] = new_gradient[model], new_information[model]
                settled = moved < tol * (1 + np.abs(beta[model]).max(initial=0)) or abs(value[model] - before) < tol * (1 + abs(before))
                if settled and moved < 1e-6:
                    used = models[model]
                    results[model] = beta[model, used], np.linalg.inv(information[model][np.ix_(used, used)]), float(value[model]), turn
                    steps[model] = 0
                else:
                    aim(model)
            if len(results) == len(models):
                return [results[model] for model in range(len(models))]
        raise RuntimeError(f"logit fit did not converge in {max_iter} steps")
    finally:
        kinds.unpersist()


def score_sets(kinds: DataFrame, betas: dict[int, np.ndarray]) -> DataFrame:
    """(by, n, size, hit, log_probability) of each kind of set under the model of its ``by``.

    ``hit`` tells whether the most probable alternative was chosen; of nearly equal ones the
    first counts. ``log_probability`` is that of the chosen alternative.
    """
    width = len(next(iter(betas.values())))
    table = np.array([betas.get(key, np.zeros(width)) for key in range(max(betas) + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, by, n = (batch.column(name).to_numpy() for name in ("chosen", "by", "n"))
            for rows, terms in _sets_by_size(batch, width):
                logs = _log_probabilities(terms, table[by[rows]][:, :, None].astype(float))[:, :, 0]
                shares = np.exp(logs)
                first = (shares >= shares.max(axis=1, keepdims=True) * (1 - TIE_TOLERANCE)).argmax(axis=1)
                size = np.full(len(rows), terms.shape[1])
                columns = [by[rows], n[rows], size, first == chosen[rows], logs[np.arange(len(rows)), chosen[rows]]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["by", "n", "size", "hit", "log_probability"])

    return kinds.select("terms", "chosen", F.col("by").cast("long"), "n").mapInArrow(
        run, "by long, n long, size long, hit boolean, log_probability double"
    )
