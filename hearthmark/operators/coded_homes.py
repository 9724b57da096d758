"""Encode homes as compact binary records of their fold's model inputs, for shuffle-heavy jobs.

Each field depends on exactly one raw column, so raw values can be swapped between homes by swapping
fields. A categorical column with structural nulls therefore has two fields, for the amenity being
present or absent, and each column that indicates the absence has an is-zero flag.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthmark.functions.columns import quoted
from hearthmark.models.ensemble import (
    Ensemble,
    FoldModel,
    level_indices,
    iter_model_rows,
)
from hearthmark.operators.blocks import Block
from hearthmark.operators.recipes import Recipe
from hearthmark.schema import KEY, PRICE

_IF_ABSENT, _IS_ZERO = " if absent", " is zero"


class RecordEncoding:
    """Record layout for one model: numeric features as model inputs, categoricals as indices."""

    def __init__(self, model: FoldModel, recipe: Recipe):
        self.model = model
        self._witnesses = {name: _witnesses(recipe, name) for name in model.features}
        self._by_position = {}
        self._affected = defaultdict(list)
        dtypes = {}
        for name, indicator_cols in self._witnesses.items():
            if name in model.levels:
                levels = model.levels[name]
                unseen_level = max(levels, key=len, default="") + "?"
                self._by_position[name] = model.encode(
                    name, pa.array([*levels, unseen_level, None])
                )
                dtypes[name] = np.min_scalar_type(len(levels) + 1)
            else:
                dtypes[name] = model.encode(name, pa.array([0.0])).dtype
            for indicator_col in indicator_cols:
                dtypes |= {
                    name + _IF_ABSENT: dtypes[name],
                    indicator_col + _IS_ZERO: bool,
                }
            for raw_col in (name, *indicator_cols):
                self._affected[raw_col].append(name)
        self._record = np.dtype(list(dtypes.items()))

    @classmethod
    def by_fold(cls, ensemble: Ensemble) -> dict[int, Self]:
        return {
            fold: cls(model, ensemble.recipe) for fold, model in ensemble.models.items()
        }

    def pack(self, batch: pa.RecordBatch) -> pa.Array:
        records = np.zeros(len(batch), self._record)
        for field in self._record.names:
            name = field.removesuffix(_IF_ABSENT)
            values = batch[field]
            if name in self._by_position:
                indices = level_indices(values, self.model.levels[name])
                records[field] = indices + np.asarray(values.is_null())
            elif field.endswith(_IS_ZERO):
                records[field] = np.asarray(values)
            else:
                records[field] = self.model.encode(name, values)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * records.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(batch), buffers)

    def unpack(self, packed_records: pa.Array) -> Block:
        buffer = b"".join(packed_records.to_numpy(zero_copy_only=False))
        records = np.ndarray(len(packed_records), self._record, buffer)
        return {field: records[field] for field in self._record.names}

    def fields_of(self, raw_col: str) -> list[str]:
        fields = raw_col, raw_col + _IF_ABSENT, raw_col + _IS_ZERO
        return [field for field in fields if field in self._record.fields]

    def affected_by(self, raw_col: str) -> list[str]:
        """Return the model features that depend on a raw column."""
        return self._affected.get(raw_col, [])

    def inputs(self, feature: str, block: Block) -> np.ndarray:
        """Return the feature's input matrix, with one row per home in the unpacked block."""
        codes = block[feature]
        if indicator_cols := self._witnesses[feature]:
            is_absent = np.all(
                [block[indicator_col + _IS_ZERO] for indicator_col in indicator_cols],
                axis=0,
            )
            codes = np.where(is_absent, block[feature + _IF_ABSENT], codes)
        if feature in self._by_position:
            codes = self._by_position[feature].take(codes, axis=0)
        return np.ascontiguousarray(codes).reshape(len(codes), -1)


def encode_homes(homes: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return id, fold, ``actual`` log price and ``codes`` for each home whose fold has a model."""
    recipe = ensemble.recipe
    encodings = RecordEncoding.by_fold(ensemble)
    field_exprs = {}

    def build_feature_sql(name: str, indicator_value: str) -> str:
        return recipe.sql(
            name, lambda column: quoted(name) if column == name else indicator_value
        )

    for name in recipe.features:
        field_exprs[name] = build_feature_sql(name, "1")
        for indicator_col in _witnesses(recipe, name):
            field_exprs[name + _IF_ABSENT] = build_feature_sql(name, "0")
            field_exprs[indicator_col + _IS_ZERO] = f"{quoted(indicator_col)} <=> 0"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, row_indices in iter_model_rows(
                np.asarray(batch["fold"]), list(encodings)
            ):
                fold_batch = batch.take(row_indices)
                codes = encodings[fold].pack(fold_batch)
                yield fold_batch.select([KEY, "fold", "actual"]).append_column(
                    "codes", codes
                )

    base_cols = [KEY, "fold", f"ln({PRICE}) AS actual"]
    field_cols = [f"{sql} AS {quoted(field)}" for field, sql in field_exprs.items()]
    schema = homes.selectExpr(*base_cols, "binary(NULL) AS codes").schema
    return homes.selectExpr(*base_cols, *field_cols).mapInArrow(encode_batches, schema)


def _witnesses(recipe: Recipe, feature: str) -> list[str]:
    return sorted(recipe.inputs(feature) - {feature})
