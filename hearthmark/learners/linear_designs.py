"""Per-fold Gram matrices of the encoded features, used to fit and score linear models.

Spark aggregates, per fold, the cross-products of the raw columns: numeric values, null indicators
and one-hot levels. Imputation, scaling and dropping levels are linear in those columns, so each
fold's normal equations follow from the other folds' sums, and its validation error from its own.
A single pass therefore covers all folds, penalties and feature subsets. Only nonzero products are
aggregated, and the highest-cardinality feature is placed last, where its cardinality is unlimited.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmark.learners import linear_solvers
from hearthmark.learners.linear_solvers import Products
from hearthmark.models.ensemble import to_filled_array, level_indices
from hearthmark.models.linear import LinearModel
from hearthmark.operators.blocks import group_indices_by_label, rebatch_to_tables
from hearthmark.operators.fold_statistics import (
    FoldPreprocessor,
    fit_fold_preprocessors,
)
from hearthmark.operators.recipes import LINEAR_RECIPE, TARGET, Recipe
from hearthmark.runtime import spread

# Every Gram matrix starts with the intercept column (all ones), followed by the target.
_ONE, _TARGET, _LEADING = 0, 1, 2
_CELLS_AT_ONCE = 2**21
_LEVEL_SUMS_PER_FOLD = 2**21


class DesignColumn(NamedTuple):
    """A design matrix column, identified by its source feature and, if categorical, its level."""

    feature: str
    level: str | None = None


class Solution(NamedTuple):
    intercept: float
    weights: np.ndarray


@dataclass(frozen=True)
class FoldDesign:
    """One fold's design: standardised numeric columns, then one-hot columns (first level dropped).

    Stores their Gram matrices over the training rows and over the held-out validation rows.
    """

    fit: FoldPreprocessor
    columns: list[DesignColumn]
    training: Products
    held: Products

    def solve(self, l1: float, l2: float, start: Solution | None = None) -> Solution:
        """Minimise half the sum of squared errors + l1 * ||w||_1 + l2 * ||w||_2^2 / 2."""
        if not l1 and not l2:
            return self._solution(linear_solvers.solve_min_norm(*self._equations))
        warm_start = start and np.append(
            start.intercept - self.fit.target.center, start.weights
        )
        return self._solution(
            linear_solvers.solve_elastic_net(*self._equations, l1, l2, warm_start)
        )

    def held_error(self, solution: Solution) -> tuple[int, float]:
        """Return the row count and RMSE of the validation fold."""
        error_coefs = np.append(
            [solution.intercept - self.fit.target.center, -1], solution.weights
        )
        num_rows = round(self.held.rows[_ONE, _ONE])
        return num_rows, math.sqrt(
            max(error_coefs @ self.held.times(error_coefs), 0) / num_rows
        )

    def held_errors_without(self, features: Sequence[str], l2: float) -> list[float]:
        """Return the ridge validation RMSE with each of the ``features`` left out in turn.

        Constraining some weights to 0 shifts the others along the corresponding columns of the
        inverse Gram matrix, so a single inversion replaces one refit per feature.
        """
        gram, xty = self._equations
        rhs = np.column_stack([xty, np.eye(len(xty), gram.leading)])
        coefs, inverse = np.hsplit(
            linear_solvers.add_ridge_penalty(gram, l2).solve(rhs), [1]
        )
        column_features = np.array(["", *(column.feature for column in self.columns)])
        errors = []
        for feature in features:
            indices = np.flatnonzero(column_features == feature)
            if (indices < gram.leading).all():
                delta = inverse[:, indices] @ np.linalg.solve(
                    inverse[np.ix_(indices, indices)], coefs[indices]
                )
                errors.append(self.held_error(self._solution((coefs - delta)[:, 0]))[1])
            else:
                reduced_design = self.restricted_to(set(column_features) - {feature})
                errors.append(reduced_design.held_error(reduced_design.solve(0, l2))[1])
        return errors

    def rank(self) -> int:
        """Return the rank of the centred design matrix."""
        return linear_solvers.rank(self._equations[0])

    def restricted_to(self, features: Collection[str]) -> "FoldDesign":
        is_selected = [column.feature in features for column in self.columns]
        mask = np.array([True] * _LEADING + is_selected)
        columns = list(compress(self.columns, is_selected))
        return FoldDesign(
            self.fit, columns, self.training.only(mask), self.held.only(mask)
        )

    def model(self, solution: Solution) -> LinearModel:
        numeric_terms = []
        categorical_terms = {
            name: {
                "feature": name,
                "fill": self.fit.modes.get(name),
                "levels": [],
                "weights": [],
            }
            for name in self.fit.levels
        }
        for (name, level), weight in zip(
            self.columns, solution.weights.tolist(), strict=True
        ):
            if level is None:
                scaling = self.fit.numbers[name].scaling._asdict()
                numeric_terms.append({"feature": name, **scaling, "weight": weight})
            else:
                categorical_terms[name]["levels"].append(level)
                categorical_terms[name]["weights"].append(weight)
        return LinearModel(
            solution.intercept, numeric_terms, list(categorical_terms.values())
        )

    @cached_property
    def _equations(self) -> tuple[Products, np.ndarray]:
        input_mask = np.arange(_LEADING + len(self.columns)) != _TARGET
        return self.training.only(input_mask), self.training.rows[_TARGET, input_mask]

    def _solution(self, coefficients: np.ndarray) -> Solution:
        return Solution(
            self.fit.target.center + float(coefficients[0]), coefficients[1:]
        )


def build_fold_designs(
    development: DataFrame, folds: int, recipe: Recipe = LINEAR_RECIPE
) -> dict[int, FoldDesign]:
    prepared_df = recipe.training_frame(development)
    preprocessors = fit_fold_preprocessors(prepared_df, recipe, folds)
    layout = _RawColumnLayout(list(preprocessors.values()))
    partial_sums_df = spread(prepared_df).mapInArrow(
        layout.products, "fold int, i int, j int, total double"
    )
    fold, i, j, total = map(
        np.asarray, partial_sums_df.groupBy("fold", "i", "j").sum("total").toArrow()
    )
    sums = np.zeros((folds, layout.leading, layout.width))
    sums[fold - 1, i, j] = total
    return {
        fold: layout.design(
            preprocessor,
            sum(sums[f - 1] for f in preprocessors if f != fold),
            sums[fold - 1],
        )
        for fold, preprocessor in preprocessors.items()
    }


class _RawColumnLayout:
    """Raw column indices shared by all folds. Numeric values are shifted to keep the sums small."""

    def __init__(self, preprocessors: Sequence[FoldPreprocessor]):
        first = preprocessors[0]
        self.target_shift = first.target.fill
        self.shifts = {name: stats.fill for name, stats in first.numbers.items()}
        levels = {
            n: sorted({v for p in preprocessors for v in p.levels[n]})
            for n in first.levels
        }
        self.levels = dict(sorted(levels.items(), key=lambda entry: len(entry[1])))
        # Each feature has a null indicator, followed by a value column or one column per level.
        sizes = dict.fromkeys(self.shifts, 1) | {
            n: len(v) for n, v in self.levels.items()
        }
        self.null, self.width = {}, _LEADING
        for name, size in sizes.items():
            self.null[name] = self.width
            self.width += 1 + size
        self.leading = self.width - max(map(len, levels.values()), default=0)

    def products(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's nonzero cross-product sums for column pairs (i, j) with i <= j.

        Sums for the last categorical feature are buffered until the end of the partition, for as
        many levels as fit a fixed-size buffer. Overflow levels are emitted immediately for Spark
        to aggregate.
        """

        def to_sparse_batch(
            fold: int, columns: np.ndarray, sums: np.ndarray
        ) -> pa.RecordBatch:
            offset, i = np.nonzero(sums)
            indices = np.array([np.full(len(i), fold), i, columns[offset]], np.int32)
            return pa.record_batch(
                [*indices, sums[offset, i]], ["fold", "i", "j", "total"]
            )

        buffered_cols = np.arange(self.leading, self.width)[
            : _LEVEL_SUMS_PER_FOLD // self.leading
        ]
        totals = {}
        level_sums = defaultdict(lambda: np.zeros((len(buffered_cols), self.leading)))
        for table in rebatch_to_tables(batches, _CELLS_AT_ONCE // self.leading):
            columns, values = self._entries(table)
            for fold, rows in group_indices_by_label(np.asarray(table["fold"])):
                rows = rows[np.argsort(columns[rows, -1], kind="stable")]
                # The last categorical feature's levels go to a scratch column that is then dropped.
                matrix = np.zeros((len(rows), self.leading + 1))
                np.put_along_axis(
                    matrix, columns[rows].clip(max=self.leading), values[rows], 1
                )
                matrix = matrix[:, :-1]
                totals[fold] = totals.get(fold, 0) + matrix.T @ matrix
                level_cols, group_starts = np.unique(
                    columns[rows, -1], return_index=True
                )
                sums, level = (
                    np.add.reduceat(matrix, group_starts),
                    level_cols - self.leading,
                )
                is_overflow = level >= len(buffered_cols)
                is_buffered = (level >= 0) & ~is_overflow
                level_sums[fold][level[is_buffered]] += sums[is_buffered]
                yield to_sparse_batch(fold, level_cols[is_overflow], sums[is_overflow])
        for fold, total in totals.items():
            yield to_sparse_batch(fold, np.arange(self.leading), np.tril(total))
            yield to_sparse_batch(fold, buffered_cols, level_sums.pop(fold))

    def design(
        self,
        preprocessor: FoldPreprocessor,
        train_sums: np.ndarray,
        validation_sums: np.ndarray,
    ) -> FoldDesign:
        """Convert the raw sums from ``products`` into Gram matrices of a fold's encoded columns."""
        position = {DesignColumn(name): self.null[name] + 1 for name in self.shifts}
        for name, levels in self.levels.items():
            level_index = dict(zip(levels, range(self.null[name] + 1, self.width)))
            position |= {
                DesignColumn(name, level): level_index[level]
                for level in preprocessor.levels[name][1:]
            }
        leading = {
            column: index for column, index in position.items() if index < self.leading
        }
        trailing = {
            column: index for column, index in position.items() if index >= self.leading
        }
        transform = self._mix(preprocessor, leading)

        def encode_gram(upper: np.ndarray) -> Products:
            leading_block = (
                upper[:, : self.leading] + np.triu(upper[:, : self.leading], 1).T
            )
            cross_block = upper[:, list(trailing.values())]
            for offset, (name, level) in enumerate(trailing):
                if level == preprocessor.modes[name]:
                    cross_block[:, offset] += leading_block[self.null[name]]
            return Products(
                transform @ np.hstack([leading_block @ transform.T, cross_block]),
                cross_block[_ONE],
            )

        return FoldDesign(
            preprocessor,
            list(position),
            encode_gram(train_sums),
            encode_gram(validation_sums),
        )

    def _entries(self, homes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Encode rows sparsely: per feature, the index of the one active column and its value."""
        columns = [np.full(len(homes), _ONE), np.full(len(homes), _TARGET)]
        values = [np.ones(len(homes)), np.asarray(homes[TARGET]) - self.target_shift]
        for name, null_index in self.null.items():
            is_null = np.asarray(homes[name].is_null())
            if name in self.levels:
                offset = level_indices(homes[name], self.levels[name])
                value = 1.0
            else:
                offset = 0
                value = to_filled_array(homes[name], 0.0) - self.shifts[name]
            columns.append(np.where(is_null, null_index, null_index + 1 + offset))
            values.append(np.where(is_null, 1.0, value))
        return np.column_stack(columns), np.column_stack(values)

    def _mix(
        self, preprocessor: FoldPreprocessor, position: dict[DesignColumn, int]
    ) -> np.ndarray:
        """Build the linear map from the leading raw columns to a fold's leading encoded columns."""
        transform = np.zeros((_LEADING + len(position), self.leading))
        transform[_ONE, _ONE] = 1
        transform[_TARGET, [_ONE, _TARGET]] = (
            self.target_shift - preprocessor.target.center,
            1,
        )
        for row, ((name, level), index) in zip(transform[_LEADING:], position.items()):
            if level is not None:
                row[index] = 1
                row[self.null[name]] = level == preprocessor.modes[name]
            elif (stats := preprocessor.numbers[name]).varies:
                row[_ONE] = (self.shifts[name] - stats.center) / stats.spread
                row[index] = 1 / stats.spread
                row[self.null[name]] = (stats.fill - self.shifts[name]) / stats.spread
        return transform
