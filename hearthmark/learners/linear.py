"""Least squares, ridge, lasso and elastic net learners, which differ only in their penalties."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthmark.learners.base import Fit, require_non_negative
from hearthmark.learners.linear_designs import FoldDesign, Solution, build_fold_designs
from hearthmark.models.linear import LinearEnsemble
from hearthmark.operators.model_summaries import summarise_coefficients
from hearthmark.operators.recipes import LINEAR_RECIPE, Recipe
from hearthmark.runtime import create_small_df
from hearthmark.schema import EXCLUDED_FEATURES


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares, using the minimum-norm solution if the design is rank-deficient."""

    dropped: Sequence[str] = field(default=EXCLUDED_FEATURES, kw_only=True)

    def penalties(self, num_rows: int) -> tuple[float, float]:
        """Return the L1 and L2 penalties, scaled for a loss of half the sum of squared errors."""
        return 0.0, 0.0

    def solve(self, design: FoldDesign, warm_start: Solution | None = None) -> Solution:
        return design.solve(*self.penalties(design.fit.homes), warm_start)

    def recipe(self, df: DataFrame) -> Recipe:
        return LINEAR_RECIPE.of(df, self.dropped)

    def fit(self, development_df: DataFrame, num_folds: int) -> Fit:
        spark = development_df.sparkSession
        models = {}
        fold_stats = []
        for fold, design in build_fold_designs(
            development_df, num_folds, self.recipe(development_df)
        ).items():
            solution = self.solve(design)
            models[fold] = design.model(solution)
            num_zeros = int((solution.weights == 0).sum())
            fold_stats.append(
                (
                    fold,
                    solution.intercept,
                    len(design.columns),
                    num_zeros,
                    design.rank(),
                )
            )
        ensemble = LinearEnsemble(models)
        coefficients_df = summarise_coefficients(ensemble.checkpoints(spark))
        schema = "fold int, intercept double, width int, zero_coefficients int, design_rank int"
        reports = {
            "coefficients": coefficients_df.orderBy(
                "mean_abs_coefficient", ascending=False
            ),
            "fold_models": create_small_df(spark, fold_stats, schema),
        }
        return Fit(ensemble, reports)


@dataclass(frozen=True)
class Ridge(LeastSquares):
    """Minimises the sum of squared errors plus ``alpha`` times the weights' squared L2 norm."""

    alpha: float = 15.0

    def __post_init__(self):
        require_non_negative(self, "alpha")

    def penalties(self, num_rows: int) -> tuple[float, float]:
        return 0.0, self.alpha


@dataclass(frozen=True)
class ElasticNet(LeastSquares):
    """Linear regression with combined L1 and L2 regularisation.

    Minimises ``MSE / 2 + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||_2^2 / 2)``.
    """

    alpha: float = 0.0004
    l1_ratio: float = 0.9

    def __post_init__(self):
        require_non_negative(self, "alpha")
        if not 0 <= self.l1_ratio <= 1:
            raise ValueError("l1_ratio must be from 0 to 1.")

    def penalties(self, num_rows: int) -> tuple[float, float]:
        return num_rows * self.alpha * self.l1_ratio, num_rows * self.alpha * (
            1 - self.l1_ratio
        )


@dataclass(frozen=True)
class Lasso(ElasticNet):
    alpha: float = 0.000225
    l1_ratio: float = 1.0


class FoldScore(NamedTuple):
    candidate: int
    fold: int
    homes: int
    rmse_log: float
    nonzero: int


def score_candidates(
    designs: dict[int, FoldDesign], candidates: Sequence[LeastSquares]
) -> Iterator[FoldScore]:
    """Cross-validate linear learners on shared designs, warm-starting each from the last fit."""
    for fold, design in designs.items():
        solution = None
        for index, candidate in enumerate(candidates):
            solution = candidate.solve(design, solution)
            num_nonzero = int(np.count_nonzero(solution.weights))
            yield FoldScore(index, fold, *design.held_error(solution), num_nonzero)
