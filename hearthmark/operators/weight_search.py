"""Search for blend weights in a single pass over the predictions.

For weights w that sum to 1, a blend's error is the weighted sum of its components' errors, so its
sum of squared errors is w'Gw, where G is the Gram matrix of those errors. G is aggregated once per
fold and then reused to score any number of candidate weights and held-out folds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.columns import array_sql
from hearthmark.operators.evaluation import SCORE_DECIMALS, pooled_rmse
from hearthmark.operators.ordering import rank_summary, top_per_group
from hearthmark.runtime import DataError, collect_at_most, create_small_df
from hearthmark.schema import PRICE

FOLD_LIMIT = 10_000


@dataclass(frozen=True)
class ErrorProducts:
    """Per-fold home counts and error Gram matrices (G)."""

    folds: list[int]
    homes: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, aligned_df: DataFrame, num_components: int) -> "ErrorProducts":
        error_exprs = [
            f"predictions[{i}] - ln({PRICE}) AS e{i}" for i in range(num_components)
        ]
        gram_sql = array_sql(
            f"sum(e{i} * e{j})"
            for i in range(num_components)
            for j in range(num_components)
        )
        by_fold = aligned_df.selectExpr("fold", *error_exprs).groupBy("fold")
        rows = collect_at_most(
            by_fold.agg(F.count("*"), F.expr(gram_sql)), FOLD_LIMIT, "folds"
        )
        if not rows:
            raise DataError(
                "The experiments share no home with the same fold and price."
            )
        folds, home_counts, flat_grams = zip(*sorted(rows))
        return cls(
            list(folds),
            np.array(home_counts),
            np.reshape(flat_grams, (-1, num_components, num_components)),
        )

    @property
    def components(self) -> int:
        return self.sums.shape[1]

    def mean(self, fold_mask: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return G divided by the home count, pooled over the selected folds."""
        return self.sums[fold_mask].sum(axis=0) / self.homes[fold_mask].sum()


def score_weight_grid(
    spark: SparkSession, products: ErrorProducts, steps: int
) -> DataFrame:
    """Score and rank every weight combination in multiples of 1/steps.

    Returns the columns ``steps``, ``weights``, ``rmse_log`` and ``place``.
    """
    gram_df = create_small_df(
        spark, [(products.mean().tolist(),)], "g array<array<double>>"
    )
    scored_df = _with_candidate_weights(gram_df, products.components, steps).select(
        "steps", "weights", _blend_rmse("g", products.components).alias("rmse_log")
    )
    return rank_summary(scored_df, F.round("rmse_log", SCORE_DECIMALS), "steps")


def select_best_weights(
    spark: SparkSession, products: ErrorProducts, steps: int
) -> DataFrame:
    """Return the best weights on the grid and their RMSE for each ``scope``.

    'all' selects and scores on all homes. 'fold_N' selects on the other folds and scores on fold N.
    'cross_fitted' pools those fold scores to estimate the out-of-sample error of the selection.
    """
    all_positions = range(products.components)
    return select_best_weights_per_blend(spark, products, [all_positions], steps).drop(
        "positions"
    )


def select_best_weights_per_blend(
    spark: SparkSession,
    products: ErrorProducts,
    blends: Sequence[Sequence[int]],
    steps: int,
) -> DataFrame:
    """Like ``select_best_weights``, for equal-sized component sets keyed by ``positions``."""
    if len(products.folds) < 2:
        raise DataError("Confirming blend weights needs at least two folds.")
    scopes = [("all", int(products.homes.sum()), products.mean(), products.mean())]
    for fold, home_count in zip(products.folds, products.homes.tolist()):
        is_held_out = np.equal(products.folds, fold)
        scopes.append(
            (
                f"fold_{fold}",
                home_count,
                products.mean(~is_held_out),
                products.mean(is_held_out),
            )
        )
    rows = [
        (
            list(positions),
            scope,
            home_count,
            *(gram[np.ix_(positions, positions)].tolist() for gram in matrices),
        )
        for positions in blends
        for scope, home_count, *matrices in scopes
    ]
    schema = """positions array<int>, scope string, homes bigint,
        seen array<array<double>>, held array<array<double>>"""
    blend_size = len(blends[0])
    candidates_df = _with_candidate_weights(
        create_small_df(spark, rows, schema), blend_size, steps
    )
    order_by = [F.round(_blend_rmse("seen", blend_size), SCORE_DECIMALS), "steps"]
    best_df = top_per_group(candidates_df, ["positions", "scope"], order_by, 1).select(
        "positions",
        "scope",
        "weights",
        "homes",
        _blend_rmse("held", blend_size).alias("rmse_log"),
    )
    cross_fitted_df = (
        best_df.filter(F.col("scope") != "all")
        .groupBy("positions", F.lit("cross_fitted").alias("scope"))
        .agg(F.sum("homes").alias("homes"), pooled_rmse().alias("rmse_log"))
    )
    return best_df.unionByName(cross_fitted_df, allowMissingColumns=True)


def solve_optimal_weights(mean_products: np.ndarray) -> np.ndarray:
    """Minimise w'Gw over non-negative weights that sum to 1 (Wolfe's 1976 method)."""
    gram = mean_products / (mean_products.diagonal().max() or 1.0)
    weights = np.eye(len(gram))[gram.diagonal().argmin()]
    while True:
        iterate, active = weights.copy(), weights > 0
        active[(gram @ weights).argmin()] = True
        while True:
            # Adding 1 preserves the minimiser under the sum-to-1 constraint and makes G invertible.
            target = np.zeros(len(gram))
            target[active] = np.linalg.pinv(gram[np.ix_(active, active)] + 1).sum(
                axis=1
            )
            target /= target.sum()
            negative_idx = np.flatnonzero(target < 0)
            if not len(negative_idx):
                break
            step_limits = iterate[negative_idx] / (
                iterate[negative_idx] - target[negative_idx]
            )
            iterate += step_limits.min() * (target - iterate)
            active[negative_idx[step_limits.argmin()]] = False
        if target @ gram @ target >= weights @ gram @ weights:
            return weights
        weights = target


def _with_candidate_weights(
    df: DataFrame, num_components: int, steps: int
) -> DataFrame:
    remaining = F.lit(steps)
    step_cols = []
    for position in range(num_components - 1):
        df = df.withColumn(
            f"step_{position}", F.explode(F.sequence(F.lit(0), remaining))
        )
        step_cols.append(F.col(f"step_{position}"))
        remaining -= step_cols[-1]
    df = df.withColumn("steps", F.array(*step_cols, remaining))
    return df.withColumn("weights", F.transform("steps", lambda step: step / steps))


def _blend_rmse(gram_col: str, num_components: int) -> Column:
    positions = range(num_components)
    terms = [
        f"weights[{i}] * weights[{j}] * {gram_col}[{i}][{j}]"
        for i in positions
        for j in positions
    ]
    return F.expr(f"sqrt(greatest({' + '.join(terms)}, 0D))")
