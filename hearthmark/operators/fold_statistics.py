"""Per-fold preprocessing statistics, fitted on each fold's training set (all the other folds).

Values are counted once, with a counter per fold, and every statistic is derived from those
frequency tables. One scan therefore covers all folds and features, and held-out rows never leak
into their own fold's statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmark.functions.columns import array_sql
from hearthmark.operators.ordering import (
    exact_quantile,
    rank_rows,
    with_cumulative_counts,
)
from hearthmark.operators.profiling import melt, with_feature_names
from hearthmark.operators.recipes import TARGET, UNKNOWN_LEVEL, Recipe
from hearthmark.runtime import DataError, run_concurrently


class Scaling(NamedTuple):
    fill: float
    center: float
    spread: float


class NumericStats(NamedTuple):
    """One feature's statistics for one fold, from ``compute_numeric_statistics``."""

    fill: float
    center: float
    spread: float
    least: float | None
    varies: bool
    edges: list[float]
    edge_ranks: list[float]

    @property
    def scaling(self) -> Scaling:
        return Scaling(self.fill, self.center, self.spread)


@dataclass(frozen=True)
class FoldPreprocessor:
    """Fitted preprocessing parameters for one fold. Levels are sorted by code point."""

    homes: int
    target: NumericStats
    numbers: dict[str, NumericStats]
    levels: dict[str, list[str]]
    modes: dict[str, str]

    def column_names(self, one_hot: bool) -> list[str]:
        """Return the numeric column names, then the categorical ones or their one-hot columns."""
        indicators = (
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        )
        return [*self.numbers, *(indicators if one_hot else self.levels)]


def count_training_values(
    prepared: DataFrame, columns: Sequence[str], folds: int
) -> DataFrame:
    """Count each column's values in each fold's training set, as (position, fold, value, homes)."""
    counters_sql = array_sql(
        f"count_if(fold != {fold})" for fold in range(1, folds + 1)
    )
    return (
        melt(prepared, columns, ["fold"])
        # Integer-valued doubles share their low bits, so they collide in Spark's first-level hash map.
        .groupBy("position", "value", F.hash("value"))
        .agg(F.expr(f"{counters_sql} AS counters"))
        .selectExpr(
            "position", "value", "posexplode_outer(counters) AS (counter, homes)"
        )
        .selectExpr("position", "counter + 1 AS fold", "value", "homes")
        .filter("homes > 0")
    )


def compute_numeric_statistics(
    prepared: DataFrame, numbers: Sequence[str], folds: int, bins: int = 0
) -> DataFrame:
    """Compute, per fold and numeric feature, the exact median (``fill``) and the mean and
    population standard deviation after imputation. ``edges`` split the values into about ``bins``
    equal-frequency bins."""
    crosses_quantile = f"(below + homes) * {bins} DIV total > below * {bins} DIV total"
    is_edge = (
        f"value IS NOT NULL AND (kinds <= {bins} OR below = 0 OR {crosses_quantile})"
    )
    edge_sql = "struct(value, (below + homes / 2) / total AS rank)"
    empty_edges_sql = "cast(array() AS array<struct<value double, rank double>>)"
    # Compute moments about the minimum to keep their sums small.
    agg_exprs = [
        "sum(homes) AS homes",
        "sum(nvl2(value, 0, homes)) AS missing_count",
        "sum(homes * (value - least)) AS first",
        "sum(homes * (value - least) * (value - least)) AS second",
        (
            f"sort_array(collect_list(if({is_edge}, {edge_sql}, NULL))) AS edges"
            if bins
            else f"{empty_edges_sql} AS edges"
        ),
    ]
    sums_df = (
        with_cumulative_counts(
            count_training_values(prepared, numbers, folds), ["position", "fold"]
        )
        .groupBy("position", "fold", "least", "kinds")
        .agg(
            F.coalesce(exact_quantile(0.5), F.lit(0.0)).alias("fill"),
            *map(F.expr, agg_exprs),
        )
    )
    shifted_mean = "(first + missing_count * (fill - least)) / homes"
    variance = f"(second + missing_count * pow(fill - least, 2)) / homes - pow({shifted_mean}, 2)"
    stats_df = sums_df.selectExpr(
        "position",
        "fold",
        "missing_count",
        "fill",
        f"coalesce(least + {shifted_mean}, 0D) AS center",
        f"if(kinds > 1, sqrt({variance}), 1D) AS spread",
        "least",
        "kinds > 1 AS varies",
        "edges.value AS edges",
        "edges.rank AS edge_ranks",
        "homes",
    )
    return with_feature_names(stats_df, numbers)


def count_training_levels(
    prepared: DataFrame, categorical_cols: Sequence[str], folds: int
) -> DataFrame:
    counts_df = with_feature_names(
        count_training_values(prepared, categorical_cols, folds), categorical_cols
    )
    return counts_df.filter("value IS NOT NULL").selectExpr(
        "fold", "feature", "value AS level_name", "homes"
    )


def build_vocabulary(
    prepared: DataFrame, categorical_cols: Sequence[str], folds: int
) -> DataFrame:
    """Index each fold's categorical levels, flagging each feature's first level and its mode.

    'Unknown' has index 0; other levels are numbered from 1 in code point order. There is no limit
    on a feature's cardinality.
    """
    group_cols = ["fold", "feature"]
    level = F.col("level_name")
    ranked_df = rank_rows(
        count_training_levels(prepared, categorical_cols, folds),
        group_cols,
        ["level_name"],
    )
    per_feature_df = ranked_df.groupBy(*group_cols).agg(
        F.min(F.struct(-F.col("homes"), "place"))["place"].alias("mode_place"),
        F.min(F.when(level == UNKNOWN_LEVEL, F.col("place"))).alias("unknown_place"),
    )
    return ranked_df.join(per_feature_df, group_cols).selectExpr(
        *group_cols,
        "level_name",
        "homes",
        """int(CASE WHEN place = unknown_place THEN 0 WHEN place > unknown_place THEN place - 1
            ELSE place END) AS level_index""",
        "place = 1 AS is_first",
        "place = mode_place AS is_mode",
    )


def fit_numbers(
    prepared: DataFrame, numbers: Sequence[str], folds: int, bins: int = 0
) -> dict[int, FoldPreprocessor]:
    """Collect numeric feature and target statistics to the driver, one row per fold and feature."""
    columns = [*numbers, TARGET]
    rows = compute_numeric_statistics(prepared, columns, folds, bins).collect()
    rows_by_key = {(row.fold, row.feature): row for row in rows}
    preprocessors = {}
    for fold in range(1, folds + 1):
        if (fold, TARGET) not in rows_by_key:
            raise DataError(f"Fold {fold} has no training homes.")
        stats = {
            c: NumericStats(
                *(rows_by_key[fold, c][name] for name in NumericStats._fields)
            )
            for c in columns
        }
        preprocessors[fold] = FoldPreprocessor(
            rows_by_key[fold, TARGET].homes, stats.pop(TARGET), stats, {}, {}
        )
    return preprocessors


def fit_fold_preprocessors(
    prepared: DataFrame, recipe: Recipe, folds: int, bins: int = 0
) -> dict[int, FoldPreprocessor]:
    """Fit a preprocessor for each fold, with all the statistics needed to encode model inputs.

    Collects one row per numeric feature and categorical level, i.e. one per model parameter.
    """

    def collect_level_counts() -> list:
        if not recipe.categories:
            return []
        return count_training_levels(prepared, recipe.categories, folds).collect()

    preprocessors, level_counts = run_concurrently(
        prepared.sparkSession,
        [
            lambda: fit_numbers(prepared, recipe.numbers, folds, bins),
            collect_level_counts,
        ],
    )
    for preprocessor in preprocessors.values():
        preprocessor.levels.update({name: [] for name in recipe.categories})
    for fold, feature, level, _ in sorted(level_counts):
        preprocessors[fold].levels[feature].append(level)
    for fold, feature, level, _ in sorted(
        level_counts, key=lambda row: (-row.homes, row.level_name)
    ):
        preprocessors[fold].modes.setdefault(feature, level)
    return preprocessors


def get_development_size(preprocessors: dict[int, FoldPreprocessor]) -> int:
    """Return the development set's row count, given that each row is in all training sets but one."""
    return sum(p.homes for p in preprocessors.values()) // (len(preprocessors) - 1)


def require_varying_target(preprocessors: dict[int, FoldPreprocessor]) -> None:
    if not all(p.target.varies for p in preprocessors.values()):
        raise DataError(
            "The price cannot be standardised: a fold's training prices are all equal."
        )
