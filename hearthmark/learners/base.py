"""Interfaces, result types and parameter validation shared by all learners."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

from hearthmark.operators.recipes import Recipe
from hearthmark.runtime import DataError
from hearthmark.schema import KEY


class Predictor(Protocol):
    def predict(
        self, df: DataFrame, output_col: str, key_cols: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Add the predicted ln(price) as ``output_col``; ``key_cols`` uniquely identify each row.

        Rows with a ``fold`` are predicted by that fold's model, all others by the ensemble mean.
        """


@dataclass
class LearningCurve:
    """Per-step training and validation RMSE for one fold, with its early stopping rule.

    The same fold is used for early stopping and for scoring, so its score is slightly optimistic.
    The holdout score is unaffected.
    """

    max_steps: int
    patience: int
    min_delta: float = 0.0
    train_rmse: list[float] = field(default_factory=list)
    validation_rmse: list[float] = field(default_factory=list)
    best_step: int = 0

    def record(self, train_rmse: float, validation_rmse: float) -> bool:
        """Record a step's errors and return whether it is the best step so far."""
        if not math.isfinite(train_rmse + validation_rmse):
            raise DataError(f"The error is not finite at step {self.steps + 1}.")
        improved = (
            not self.best_step or validation_rmse < self.best_rmse - self.min_delta
        )
        self.train_rmse.append(float(train_rmse))
        self.validation_rmse.append(float(validation_rmse))
        if improved:
            self.best_step = self.steps
        return improved

    @property
    def steps(self) -> int:
        return len(self.validation_rmse)

    @property
    def best_rmse(self) -> float:
        return self.validation_rmse[self.best_step - 1]

    @property
    def finished(self) -> bool:
        return self.steps >= min(self.max_steps, self.best_step + self.patience)


@dataclass(frozen=True)
class Fit:
    """The result of fitting a learner: per-fold models, report tables and any learning curves."""

    predictor: Predictor
    reports: dict[str, DataFrame] = field(default_factory=dict)
    curves: dict[int, LearningCurve] = field(default_factory=dict)


class Learner(Protocol):
    """A frozen dataclass of hyperparameters. Most have ``dropped``, the features to exclude."""

    def recipe(self, df: DataFrame) -> Recipe:
        """Return the feature selection and preprocessing recipe for ``df``."""

    def fit(self, development_df: DataFrame, num_folds: int) -> Fit:
        """Fit one model of ln(price) per fold, training each on the remaining folds."""


def require_positive(learner: Learner, *param_names: str) -> None:
    if invalid := [name for name in param_names if not getattr(learner, name) > 0]:
        raise ValueError(f"{', '.join(invalid)} must be above 0.")


def require_non_negative(learner: Learner, *param_names: str) -> None:
    if invalid := [
        name for name in param_names if not 0 <= getattr(learner, name) < math.inf
    ]:
        raise ValueError(f"{', '.join(invalid)} must be finite and not negative.")
