"""Measures of association between features and the target, and between pairs of features."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.functions.columns import array_sql, name_at, quoted
from hearthmark.functions.statistics import correlation, weighted_mean
from hearthmark.operators.blocks import rebatch_to_tables
from hearthmark.operators.ordering import rank_summary
from hearthmark.operators.profiling import melt, with_feature_names

MISSING_LEVEL = "Missing"

# Scores are rounded to this precision so that floating-point noise does not affect the ranking.
_RANK_DECIMALS = 9
_COUNT_BATCH_ROWS = 30_000
_CELL_COLUMNS = ["i", "j", "a", "b", "homes"]
_MOMENTS = ("mean_x", "mean_y", "low_x", "low_y", "high_x", "high_y", "xx", "yy", "xy")


def target_correlations(
    df: DataFrame, numeric_cols: Sequence[str], target: str
) -> DataFrame:
    """Rank numeric features by absolute correlation with the target over pairwise-complete rows."""
    correlations_df = (
        melt(df, numeric_cols, [target])
        .selectExpr(
            "position",
            f"nvl2({target}, value, NULL) AS x",
            f"nvl2(value, {target}, NULL) AS y",
        )
        .groupBy("position")
        .agg(F.count("x").alias("homes"), correlation("x", "y").alias("correlation"))
    )
    sort_key = F.round(F.abs("correlation"), _RANK_DECIMALS).desc_nulls_last()
    return rank_summary(
        with_feature_names(correlations_df, numeric_cols), sort_key, "feature"
    )


def array_correlations(df: DataFrame, values: Column) -> DataFrame:
    """Return (i, j, homes, correlation) for each index pair of a fixed-length array column, over
    pairwise-complete rows. Matrix products reduce each partition to moments, avoiding an explode.
    """

    def offset_sql(side: str) -> str:
        """Return SQL for the deviation of a partition's mean from the global mean."""
        pair_window = "OVER (PARTITION BY i, j)"
        global_mean = f"try_divide(sum(homes * mean_{side}) {pair_window}, sum(homes) {pair_window})"
        return f"mean_{side} - {global_mean} AS {side}"

    correlation_sql = """CASE WHEN min(low_x) < max(high_x) AND min(low_y) < max(high_y)
        THEN try_divide(
            sum(xy + homes * x * y), sqrt(sum(xx + homes * x * x) * sum(yy + homes * y * y)))
        END"""
    moments_schema = ", ".join(f"{name} double" for name in _MOMENTS)
    return (
        df.select(values)
        .mapInArrow(
            _compute_pair_moments, f"i int, j int, homes bigint, {moments_schema}"
        )
        .selectExpr("*", offset_sql("x"), offset_sql("y"))
        .groupBy("i", "j")
        .agg(
            F.sum("homes").alias("homes"), F.expr(correlation_sql).alias("correlation")
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format."""
    values = F.expr(array_sql(f"double({quoted(name)})" for name in columns))
    return array_correlations(df, values).select(
        name_at(columns, "i").alias("feature_1"),
        name_at(columns, "j").alias("feature_2"),
        "homes",
        "correlation",
    )


def level_moments(
    df: DataFrame, categorical_cols: Sequence[str], target: str
) -> DataFrame:
    """Return the row count and the target's mean, variance and range per (feature, value)."""
    moments_df = (
        melt(df, categorical_cols, [target])
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("homes"),
            F.avg(target).alias("mean"),
            F.var_pop(target).alias("variance"),
            F.min(target).alias("low"),
            F.max(target).alias("high"),
        )
    )
    return with_feature_names(moments_df, categorical_cols)


def eta_squared(moments_df: DataFrame) -> DataFrame:
    """Compute the fraction of target variance each feature explains, from ``level_moments``."""
    means_df = moments_df.groupBy("feature").agg(
        weighted_mean(F.col("mean")).alias("center")
    )
    deviation = F.col("mean") - F.col("center")
    variance_ratio = F.try_divide(
        weighted_mean(F.col("offset") ** 2), weighted_mean(F.col("squares"))
    )
    # Broadcasting the means is safe: there is only one row per feature.
    scores_df = (
        moments_df.join(F.broadcast(means_df), "feature")
        .groupBy("feature", F.coalesce("value", F.lit(MISSING_LEVEL)))
        .agg(
            F.count("*").alias("values"),
            weighted_mean(deviation).alias("offset"),
            weighted_mean(F.col("variance") + deviation**2).alias("squares"),
            F.sum("homes").alias("homes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        .groupBy("feature")
        .agg(
            F.when(
                F.min("low") < F.max("high"), F.least(variance_ratio, F.lit(1.0))
            ).alias("eta_squared"),
            F.sum("values").alias("distinct_values"),
        )
    )
    sort_key = F.round("eta_squared", _RANK_DECIMALS).desc_nulls_last()
    return rank_summary(scores_df, sort_key, "feature")


def cramers_v(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Compute Cramer's V with Bergsma's bias correction for each pair of categorical features.

    Uses chi-squared / n = sum(count^2 / (row total * column total)) - 1, so empty contingency
    table cells never have to be materialized.
    """
    cells_df = (
        df.select(*categorical_cols)
        .mapInArrow(
            _count_level_pairs, "i int, j int, a string, b string, homes bigint"
        )
        .groupBy("i", "j", "a", "b")
        .agg(F.sum("homes").alias("homes"))
    )
    cell_count, n = F.col("homes"), F.col("n")
    proportions_df = cells_df.withColumns(
        {
            side: cell_count
            / F.sum(cell_count).over(Window.partitionBy("i", "j", side))
            for side in "ab"
        }
    )
    # Proportions sum to 1 within each level, so their total is the number of levels.
    pair_stats_df = proportions_df.groupBy("i", "j").agg(
        F.sum(cell_count).alias("n"),
        (F.sum(F.col("a") * F.col("b")) - 1).alias("phi2"),
        *[(F.round(F.sum(side)) - 1).alias(f"free_{side}") for side in "ab"],
    )
    dof_a, dof_b = F.col("free_a"), F.col("free_b")
    phi2_corrected = F.col("phi2") - F.try_divide(dof_a * dof_b, n - 1)
    min_dof = F.least(*[dof - F.try_divide(dof * dof, n - 1) for dof in (dof_a, dof_b)])
    scores_df = pair_stats_df.select(
        name_at(categorical_cols, "i").alias("feature_1"),
        name_at(categorical_cols, "j").alias("feature_2"),
        F.when((phi2_corrected > 0) & (min_dof > 0), F.sqrt(phi2_corrected / min_dof))
        .otherwise(0.0)
        .alias("cramers_v"),
    )
    sort_key = F.round("cramers_v", _RANK_DECIMALS).desc()
    return rank_summary(scores_df, sort_key, "feature_1", "feature_2")


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column i over rows where j is also present."""

    homes: np.ndarray
    means: np.ndarray
    low: np.ndarray
    high: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Moments":
        values = np.asarray(pc.list_flatten(batch[0])).reshape(len(batch), -1).T.copy()
        present = ~np.isnan(values)
        low, high = (
            np.column_stack(
                [
                    ufunc.reduce(values, 1, where=mask, initial=identity)
                    for mask in present
                ]
            )
            for ufunc, identity in ((np.fmin, np.inf), (np.fmax, -np.inf))
        )
        # Shift each column by its minimum to keep the sums of products small.
        shift = np.nan_to_num(low.diagonal(), posinf=0)[:, None]
        shifted = np.where(present, values - shift, 0)
        weights = present.T.astype(float)
        counts = weights.T @ weights
        sums = shifted @ weights
        means = sums / np.maximum(counts, 1)
        squares = np.square(shifted) @ weights - sums * means
        return cls(
            counts,
            means + shift,
            low,
            high,
            squares,
            shifted @ shifted.T - sums * means.T,
        )

    def merged(self, other: "_Moments") -> "_Moments":
        counts = self.homes + other.homes
        delta = other.means - self.means
        other_weight = other.homes / np.maximum(counts, 1)
        return _Moments(
            counts,
            self.means + other_weight * delta,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.squares + other.squares + self.homes * other_weight * delta * delta,
            self.products
            + other.products
            + self.homes * other_weight * delta * delta.T,
        )


def _compute_pair_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = map(_Moments.of, filter(len, batches))
    if first := next(batch_moments, None):
        counts, means, low, high, squares, products = reduce(
            _Moments.merged, batch_moments, first
        )
        moments = [
            means,
            means.T,
            low,
            low.T,
            high,
            high.T,
            squares,
            squares.T,
            products,
        ]
        columns = [
            *np.indices(counts.shape, np.int32),
            counts.astype(np.int64),
            *moments,
        ]
        yield pa.record_batch(
            [c.ravel() for c in columns], ["i", "j", "homes", *_MOMENTS]
        )


def _count_level_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate level pair counts on dictionary codes; exploding rows costs far more."""
    for table in rebatch_to_tables(batches, _COUNT_BATCH_ROWS):
        encoded = [
            column.fill_null(MISSING_LEVEL).combine_chunks().dictionary_encode()
            for column in table.columns
        ]
        codes = [column.indices.to_numpy().astype(np.int64) for column in encoded]
        for i, column_a in enumerate(encoded[:-1]):
            count_batches = []
            for j in range(i + 1, len(encoded)):
                levels_a = column_a.dictionary
                levels_b = encoded[j].dictionary
                cells, counts = _count_codes(
                    codes[i] * len(levels_b) + codes[j], len(levels_a) * len(levels_b)
                )
                pair_indices = [
                    np.full(len(cells), position, np.int32) for position in (i, j)
                ]
                levels = [
                    levels_a.take(cells // len(levels_b)),
                    levels_b.take(cells % len(levels_b)),
                ]
                count_batches.append(
                    pa.record_batch([*pair_indices, *levels, counts], _CELL_COLUMNS)
                )
            yield pa.concat_batches(count_batches)


def _count_codes(
    codes: np.ndarray, num_possible_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    if num_possible_codes > len(codes):
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    observed_codes = np.flatnonzero(counts)
    return observed_codes, counts[observed_codes]
