"""Linear models of ln(price), scored with built-in Spark SQL expressions."""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthmark.functions.columns import array_sql, choice_sql, literal_sql
from hearthmark.models.ensemble import Ensemble, to_filled_array, level_indices
from hearthmark.operators import recipes

_TERMS_SCHEMA = "array<struct<if_null double, slope double, shift double, weights map<string, double>>>"

# Spark map lookups are linear scans, so features with more levels use an Arrow hash lookup.
_MAX_LINEAR_SCAN_LEVELS = 500


class Term(NamedTuple):
    """One feature's contribution to a prediction: ``if_null`` for nulls, otherwise
    ``slope * value + shift`` if the feature is numeric or the level's weight if categorical.
    """

    if_null: float = 0.0
    slope: float = 0.0
    shift: float = 0.0
    weights: dict[str, float] = {}

    @classmethod
    def mean(cls, terms: Sequence["Term"]) -> "Term":
        weights = Counter()
        for term in terms:
            weights.update(
                {level: weight / len(terms) for level, weight in term.weights.items()}
            )
        *scalars, _ = zip(*terms)
        return cls(*map(fmean, scalars), dict(weights))


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose ``numbers`` and ``categories`` mirror a ``linear_checkpoints`` row."""

    intercept: float
    numbers: list[dict]
    categories: list[dict]

    @classmethod
    def from_checkpoint(cls, row: pa.StructScalar) -> Self:
        return cls(
            *(row[name].as_py() for name in ("intercept", "numbers", "categories"))
        )

    def to_checkpoint(self) -> dict:
        return {
            "intercept": self.intercept,
            "numbers": self.numbers,
            "categories": self.categories,
        }

    @cached_property
    def terms(self) -> dict[str, Term]:
        terms = {}
        for entry in self.numbers:
            slope = entry["weight"] / entry["spread"]
            center = entry["center"]
            terms[entry["feature"]] = Term(
                slope * (entry["fill"] - center), slope, -slope * center
            )
        for entry in self.categories:
            weights = {
                level: w for level, w in zip(entry["levels"], entry["weights"]) if w
            }
            terms[entry["feature"]] = Term(
                weights.get(entry["fill"], 0.0), weights=weights
            )
        return terms

    @property
    def features(self) -> list[str]:
        return list(self.terms)

    @cached_property
    def levels(self) -> dict[str, list[str]]:
        return {entry["feature"]: entry["levels"] for entry in self.categories}

    def encode(self, feature: str, values: pa.Array) -> np.ndarray:
        term = self.terms[feature]
        if feature in self.levels:
            contributions = np.array([*term.weights.values(), 0])[
                level_indices(values, list(term.weights))
            ]
        else:
            contributions = to_filled_array(values, 0.0) * term.slope + term.shift
        return np.where(values.is_null(), term.if_null, contributions)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.intercept + inputs.sum(axis=1)


class LinearEnsemble(Ensemble):
    """An ensemble of linear models. Their mean is linear, so a row needs one term per feature."""

    table = "linear_checkpoints"
    model_type = LinearModel
    base_recipe = recipes.LINEAR_RECIPE

    def slot_sql(self, fold_expr: str) -> str:
        """Return SQL for the 1-based index (slot) of a fold's model; the mean model is last."""
        model_folds = literal_sql([*self.models, 0], "array<int>")
        return f"nullif(int(array_position({model_folds}, {fold_expr})), 0)"

    def intercept_sql(self, slot: str) -> str:
        intercepts = [model.intercept for model in self.models.values()]
        return choice_sql([*intercepts, fmean(intercepts)], "double", slot)

    def term_sql(
        self, features: list[str], position: str, value: str, slot: str
    ) -> str:
        """Return SQL for the term of a preprocessed value of the feature at 0-based ``position``."""
        return self._apply_sql(
            features, f"{self._fitted_sql(features, slot)}[{position}]", value
        )

    def terms_sql(self, slot: str, without: Collection[str] = ()) -> str:
        """Return SQL for the array of a row's terms: numeric features first, then categorical."""

        def build_group_sql(features: list[str]) -> str:
            values = array_sql(map(self.recipe.sql, features))
            term_expr = self._apply_sql(features, "t", "x")
            return f"zip_with({values}, {self._fitted_sql(features, slot)}, (x, t) -> {term_expr})"

        categorical_features = [
            name for name in self.recipe.categories if name not in without
        ]
        feature_groups = filter(None, [self.recipe.numbers, categorical_features])
        return f"concat({', '.join(map(build_group_sql, feature_groups))})"

    def _terms_by_slot(self, feature: str) -> list[Term]:
        terms = [model.terms.get(feature, Term()) for model in self.models.values()]
        return [*terms, Term.mean(terms)]

    def _fitted_sql(self, features: list[str], slot: str) -> str:
        terms_by_model = zip(*map(self._terms_by_slot, features))
        return choice_sql(
            [[term._asdict() for term in terms] for terms in terms_by_model],
            _TERMS_SCHEMA,
            slot,
        )

    def _prediction(self, fold_expr: str) -> Column:
        high_cardinality = [
            name
            for name in self.recipe.categories
            if any(
                len(term.weights) > _MAX_LINEAR_SCAN_LEVELS
                for term in self._terms_by_slot(name)
            )
        ]
        slot = self.slot_sql(fold_expr)
        terms = self.terms_sql(slot, without=high_cardinality)
        intercept = self.intercept_sql(slot)
        partial_sum = F.expr(
            f"aggregate({terms}, {intercept}, (total, term) -> total + term)"
        )
        return sum(
            (self._hashed_term(name, slot) for name in high_cardinality), partial_sum
        )

    def _hashed_term(self, feature: str, slot: str) -> Column:
        """Look up a high-cardinality feature's term in a UDF; other features stay in the JVM."""
        terms = self._terms_by_slot(feature)
        levels = list(terms[-1].weights)
        # Column order: known levels, then unknown, then null.
        weights = np.array(
            [
                [*(term.weights.get(level, 0) for level in levels), 0, term.if_null]
                for term in terms
            ]
        )

        @F.arrow_udf("double")
        def look_up_weights(values: pa.Array, slots: pa.Array) -> pa.Array:
            indices = level_indices(values, levels) + np.asarray(values.is_null())
            return pa.array(weights[np.asarray(slots.fill_null(1)) - 1, indices])

        return look_up_weights(F.expr(self.recipe.sql(feature)), F.expr(slot))

    def _apply_sql(self, features: list[str], term: str, value: str) -> str:
        """Return SQL applying a ``Term`` to a value. Features are all numeric or all categorical."""
        if features[0] in self.recipe.categorical:
            return (
                f"nvl2({value}, coalesce({term}.weights[{value}], 0D), {term}.if_null)"
            )
        return f"coalesce({value} * {term}.slope + {term}.shift, {term}.if_null)"
