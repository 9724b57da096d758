"""Ensembles of a single learner's cross-validation fold models."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import ClassVar, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_finite
from hearthmark.operators.guards import with_assertion
from hearthmark.operators.recipes import Recipe
from hearthmark.runtime import DataError, create_small_df
from hearthmark.schema import CATEGORICAL_FEATURES, KEY, TABLE_SCHEMAS
from hearthmark.sources.tables import read_table

MAX_FOLD_MODELS = 100


class FoldModel(Protocol):
    """A model of ln(price) bundled with its fitted preprocessing."""

    @classmethod
    def from_checkpoint(cls, row: pa.StructScalar) -> Self: ...

    def to_checkpoint(self) -> dict: ...

    @property
    def features(self) -> list[str]: ...

    @property
    def levels(self) -> dict[str, list[str]]:
        """The known levels of each categorical feature."""

    def encode(self, feature: str, values: pa.Array) -> np.ndarray:
        """Encode a feature as model input columns, with one row per value."""

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict from the column-stacked encodings of all features."""


def encode_features(model: FoldModel, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    columns = [model.encode(name, batch[name]) for name in model.features]
    return np.column_stack(columns) if columns else np.zeros((len(batch), 1), np.uint8)


def to_filled_array(values: pa.Array, fill_value: float) -> np.ndarray:
    return np.asarray(values.fill_null(fill_value))


def standardise(
    values: pa.Array, fill_value: float, center: float, scale: float
) -> np.ndarray:
    return (to_filled_array(values, fill_value) - center) / scale


def level_indices(values: pa.Array, levels: Sequence[str]) -> np.ndarray:
    """Return each value's index in ``levels``, or ``len(levels)`` for null and unknown values."""
    value_set = pa.array(levels, values.type)
    return np.asarray(
        pc.index_in(values, value_set, skip_nulls=True).fill_null(len(levels))
    )


def iter_model_rows(
    folds: np.ndarray, models: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each model's fold and the row indices it scores: that fold's and unassigned (0)."""
    for fold in models:
        row_indices = np.flatnonzero((folds == fold) | (folds == 0))
        if len(row_indices):
            yield fold, row_indices


def fold_sql(df: DataFrame) -> str:
    """Return SQL for a row's fold, defaulting to 0 if it is null or the column is missing."""
    return "coalesce(fold, 0)" if "fold" in df.columns else "0"


class Ensemble:
    """Scores rows that have a ``fold`` out-of-fold, with the model that held that fold out, and
    other rows with the mean of all models. Scoring is a projection, so it supports streaming.
    """

    table: ClassVar[str]
    model_type: ClassVar[type[FoldModel]]
    base_recipe: ClassVar[Recipe]

    def __init__(self, models: Mapping[int, FoldModel]):
        if not models:
            raise DataError(f"There are no fold models in {self.table}.")
        self.models = dict(sorted(models.items()))
        used_features = [
            name for model in self.models.values() for name in model.features
        ]
        features = tuple(dict.fromkeys([*self.base_recipe.features, *used_features]))
        categorical = {*CATEGORICAL_FEATURES}.union(
            *(model.levels for model in self.models.values())
        )
        self.recipe = replace(
            self.base_recipe, features=features, categorical=categorical
        )
        self._checkpoints = None

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str) -> Self:
        checkpoints = (
            read_table(spark, models_dir, cls.table)
            .limit(MAX_FOLD_MODELS + 1)
            .toArrow()
        )
        if len(checkpoints) > MAX_FOLD_MODELS:
            raise DataError(f"{cls.table} has more than {MAX_FOLD_MODELS} fold models.")
        rows = checkpoints.to_struct_array() if len(checkpoints) else []
        return cls(
            {row["fold"].as_py(): cls.model_type.from_checkpoint(row) for row in rows}
        )

    @property
    def features(self) -> list[str]:
        """All numeric features followed by all categorical ones, including those no model uses."""
        return [*self.recipe.numbers, *self.recipe.categories]

    def checkpoints(self, spark: SparkSession) -> DataFrame:
        """Return the models as a DataFrame with the checkpoint table's schema."""
        if self._checkpoints is None:
            rows = [
                {"fold": fold, **model.to_checkpoint()}
                for fold, model in self.models.items()
            ]
            self._checkpoints = create_small_df(spark, rows, TABLE_SCHEMAS[self.table])
        return self._checkpoints

    def predict(
        self, df: DataFrame, output_col: str, key_cols: Sequence[str] = (KEY,)
    ) -> DataFrame:
        """Add predictions as ``output_col``. The query fails on a non-finite prediction."""
        scored_df = df.withColumn(output_col, self._prediction(fold_sql(df)))
        return scored_df.withColumn(
            output_col,
            with_assertion(
                F.col(output_col), is_finite(output_col), f"{output_col} is not finite"
            ),
        )

    def _prediction(self, fold_expr: str) -> Column:
        models = self.models

        @F.arrow_udf("double")
        def predict(inputs: pa.Array, folds: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(inputs)
            totals = np.zeros(len(batch))
            counts = np.zeros(len(batch))
            for fold, row_indices in iter_model_rows(np.asarray(folds), list(models)):
                model = models[fold]
                totals[row_indices] += model.predict(
                    encode_features(model, batch.take(row_indices))
                )
                counts[row_indices] += 1
            return pa.array(totals / np.maximum(counts, 1), mask=counts == 0)

        return predict(self.recipe.as_struct(), F.expr(fold_expr))
