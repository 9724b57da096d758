"""Align predictions from multiple models by home id and blend them in log space."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_finite, name_at, quoted
from hearthmark.functions.errors import PREDICTION
from hearthmark.operators.association import array_correlations
from hearthmark.operators.evaluation import fold_errors, summarise_folds
from hearthmark.operators.guards import require_columns, require_no_violations
from hearthmark.runtime import collect_at_most
from hearthmark.schema import KEY, PRICE

BLEND = "blend"
MAX_EXPERIMENTS = 1000


def validate_weights(
    weights: Mapping[str, float], components: Iterable[str] | None = None
) -> None:
    """Raise ValueError if the weights are not a convex combination or mismatch ``components``."""
    if not weights or not all(math.isfinite(w) and w >= 0 for w in weights.values()):
        raise ValueError(
            f"Blend weights must be given, finite and not negative: {dict(weights)}."
        )
    if not math.isclose(math.fsum(weights.values()), 1):
        raise ValueError(f"Blend weights must sum to 1: {dict(weights)}.")
    if components is not None and set(weights) != set(components):
        raise ValueError(
            f"Weights name {sorted(weights)}, components are {sorted(components)}."
        )


def weighted_sum(predictions: Iterable[Column], weights: Iterable[float]) -> Column:
    return sum(
        (value * w for value, w in zip(predictions, weights, strict=True)), F.lit(0.0)
    )


def require_experiments(predictions_df: DataFrame, experiments: Sequence[str]) -> None:
    checks = {
        f"experiment without rows ({name})": (
            F.count_if(F.col("experiment") == name) == 0
        )
        for name in experiments
    }
    require_no_violations(
        predictions_df, {label: failed.cast("int") for label, failed in checks.items()}
    )


def align_predictions(
    predictions_df: DataFrame, experiments: Sequence[str]
) -> DataFrame:
    """Return one row per id with fold, price, ``predictions`` in experiment order, and ``faults``.

    ``faults`` is an empty string if every experiment has exactly one distinct, valid row for the
    home and all agree on fold and price. Deduplication and alignment share a single shuffle.
    """
    require_columns(predictions_df, ["experiment", KEY, PRICE, "fold", PREDICTION])
    row = F.struct(*map(quoted, predictions_df.drop("experiment", KEY).columns))
    experiment_rows = [F.when(F.col("experiment") == name, row) for name in experiments]
    grouped_df = (
        predictions_df.filter(F.col("experiment").isin(list(experiments)))
        .groupBy(KEY)
        .agg(
            F.array(*map(F.min, experiment_rows)).alias("rows"),
            F.array(*map(F.max, experiment_rows)).alias("last_rows"),
        )
    )
    reference_row = F.col("rows")[0]

    def build_error_message(position: int, name: str) -> Column:
        experiment_row = F.col("rows")[position]
        reason = (
            F.when(experiment_row.isNull(), "no row")
            .when(experiment_row != F.col("last_rows")[position], "rows that differ")
            .when(experiment_row["fold"].isNull(), "no fold")
            .when(F.coalesce(experiment_row[PRICE], F.lit(0)) <= 0, "no positive price")
            .when(~is_finite(experiment_row[PREDICTION]), "no finite prediction")
            .when(experiment_row["fold"] != reference_row["fold"], "another fold")
            .when(experiment_row[PRICE] != reference_row[PRICE], "another price")
        )
        return F.concat(F.lit(f"{name} has "), reason)

    return grouped_df.select(
        KEY,
        reference_row["fold"].alias("fold"),
        reference_row[PRICE].alias(PRICE),
        F.col("rows")[PREDICTION].alias("predictions"),
        F.concat_ws(
            ", ", *[build_error_message(*entry) for entry in enumerate(experiments)]
        ).alias("faults"),
    )


def filter_aligned(alignment_df: DataFrame) -> DataFrame:
    return alignment_df.filter(F.col("faults") == "").drop("faults")


def filter_misaligned(alignment_df: DataFrame) -> DataFrame:
    return alignment_df.filter(F.col("faults") != "").select(KEY, "faults")


def blend_predictions(homes: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add ``prediction_log``, the weighted sum of the ``predictions`` array."""
    validate_weights(weights)
    component_cols = [
        F.col("predictions")[position] for position in range(len(weights))
    ]
    return homes.withColumn(PREDICTION, weighted_sum(component_cols, weights.values()))


def explode_components(
    homes: DataFrame, weights: Mapping[str, float], keep_cols: Sequence[str] = ("fold",)
) -> DataFrame:
    """Return the weight and prediction for each home and ``component``, including the blend."""
    exploded = F.posexplode(F.array_append("predictions", F.col(PREDICTION)))
    long_df = blend_predictions(homes, weights).select(
        *keep_cols, PRICE, exploded.alias("position", PREDICTION)
    )
    return long_df.withColumns(
        {
            "component": name_at([*weights, BLEND], "position"),
            "weight": F.lit([*map(float, weights.values()), 1.0])[F.col("position")],
        }
    )


def component_summary(homes: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return the weight and scores of each component and the blend, on the same homes and folds."""
    group_cols = ["component", "weight"]
    summary_df = summarise_folds(
        fold_errors(explode_components(homes, weights), group_cols), group_cols
    )
    return summary_df.select(*group_cols, "homes", "mean_cv_rmse", "cv_std", "oof_rmse")


def experiment_names(predictions_df: DataFrame) -> list[str]:
    names = collect_at_most(
        predictions_df.select("experiment").distinct(), MAX_EXPERIMENTS, "experiments"
    )
    return sorted(name for (name,) in names)


def pivot_predictions(valid_df: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """Pivot experiments into a ``predictions`` array per id and price, with null where missing."""
    pivot_cols = [
        F.max(F.when(F.col("experiment") == name, F.col(PREDICTION)))
        for name in experiments
    ]
    return valid_df.groupBy(KEY, PRICE).agg(
        F.array(*pivot_cols).cast("array<double>").alias("predictions")
    )


def correlate_residuals(homes: DataFrame, experiments: Sequence[str]) -> DataFrame:
    """Compute the residual correlation for each pair of experiments with homes in common."""
    residuals = F.transform("predictions", lambda prediction: prediction - F.ln(PRICE))
    return (
        array_correlations(homes, residuals)
        .filter("i < j AND homes > 0")
        .select(
            name_at(experiments, "i").alias("experiment_1"),
            name_at(experiments, "j").alias("experiment_2"),
            "homes",
            "correlation",
        )
    )
