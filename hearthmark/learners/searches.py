"""Hyperparameter search spaces, candidate sampling and trial evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hearthmark.functions.errors import PREDICTION
from hearthmark.learners.base import Learner
from hearthmark.learners.boosting import NativeBoosting, OneHotBoosting
from hearthmark.learners.forest import RandomForest
from hearthmark.models.forest import Forest
from hearthmark.operators.evaluation import fold_errors


class TrialResult(NamedTuple):
    """Cross-validation results for one candidate, ordered by fold."""

    fold_scores: list[float]
    fold_homes: list[int]
    best_rounds: list[int] | None


@dataclass(frozen=True)
class Interval:
    """A continuous range from ``low`` to ``high``, on a log scale if ``logarithmic``."""

    low: float
    high: float
    logarithmic: bool = False

    def at(self, quantile: float) -> float:
        if self.logarithmic:
            return self.low ** (1 - quantile) * self.high**quantile
        return self.low * (1 - quantile) + self.high * quantile


@dataclass(frozen=True)
class LatinHypercubeSearch:
    """Latin hypercube search for any learner. The ``baseline``, if given, is the first trial.

    Each batch of ``sweep`` trials covers every parameter's range evenly, endpoints included, and
    combines the parameters at random. Candidates are deterministic given the trial number and seed.
    """

    learner: Learner
    ranges: Mapping[str, Interval | Sequence]
    baseline: Mapping[str, float] | None = None
    sweep: int = 20
    seed: int = 0

    def candidate(self, trial_number: int) -> dict:
        if self.baseline and trial_number == 0:
            return dict(self.baseline)
        sweep_index, offset = divmod(trial_number - bool(self.baseline), self.sweep)
        rng = np.random.default_rng([self.seed, sweep_index])
        params = {}
        for name, values in self.ranges.items():
            interior = (np.arange(self.sweep - 2) + rng.random(self.sweep - 2)) / (
                self.sweep - 2
            )
            quantile = float(rng.permutation([0, *interior, 1])[offset])
            if isinstance(values, Interval):
                params[name] = values.at(quantile)
            else:
                params[name] = values[round(quantile * (len(values) - 1))]
        return params

    def evaluate(
        self, params: Mapping, development_df: DataFrame, num_folds: int
    ) -> TrialResult:
        fit = replace(self.learner, **params).fit(development_df, num_folds)
        scores = sorted(
            fold_errors(fit.predictor.predict(development_df, PREDICTION)).collect()
        )
        if isinstance(fit.predictor, Forest):
            fit.predictor.store.close()
        return TrialResult(
            [fold.rmse_log for fold in scores],
            [fold.homes for fold in scores],
            [curve.best_step for curve in fit.curves.values()] or None,
        )


ONEHOT_BOOSTING_SEARCH = LatinHypercubeSearch(
    OneHotBoosting(),
    {
        "rate": Interval(0.05, 0.2, logarithmic=True),
        "max_depth": tuple(range(2, 7)),
        "min_leaf": tuple(range(1, 16)),
        "row_share": Interval(0.65, 1.0),
        "column_share": Interval(0.65, 1.0),
        "l2": Interval(0.1, 30.0, logarithmic=True),
    },
    {
        "rate": 0.05,
        "max_depth": 4,
        "min_leaf": 1,
        "row_share": 1.0,
        "column_share": 1.0,
        "l2": 1.0,
    },
)

NATIVE_BOOSTING_SEARCH = LatinHypercubeSearch(
    NativeBoosting(),
    {"max_depth": tuple(range(4, 9)), "l2": Interval(1.0, 30.0, logarithmic=True)},
    {"max_depth": 6, "l2": 3.0},
)

FOREST_SEARCH = LatinHypercubeSearch(
    RandomForest(),
    {
        "trees": tuple(range(200, 1201, 100)),
        "max_depth": (5, 8, 12, 16, 24, 32, None),
        "min_split": tuple(range(2, 21)),
        "min_leaf": tuple(range(1, 11)),
        "column_share": ("log2", "sqrt", "0.2", "0.4", "0.6", "0.8", "1.0"),
        "bootstrap": (False, True),
    },
)
