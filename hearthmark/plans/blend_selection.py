"""Select a blend from saved out-of-fold predictions, without training any models."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.errors import error_columns
from hearthmark.operators import blending, evaluation
from hearthmark.operators.weight_search import (
    ErrorProducts,
    select_best_weights,
    solve_optimal_weights,
    score_weight_grid,
)
from hearthmark.runtime import checkpoint_dataframe, run_concurrently, create_small_df
from hearthmark.sources.folders import ScratchSpace, publish
from hearthmark.sources.tables import read_table

# Default experiments for the jobs. PAIR and TRIO are keyed by output column prefix.
PAIR = {"lasso": "e11_lasso", "boost": "e17_boost"}
TRIO = {**PAIR, "network": "e23_network"}
CANDIDATES = ("e04_ridge", "e11_lasso", "e14_forest", "e17_boost", "e23_network")
SAVED_WEIGHTS = {"e11_lasso": 0.4, "e17_boost": 0.275, "e23_network": 0.325}

PAIR_STEPS = 100
TRIO_STEPS = 40
REPORTED_MIXES = 10


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise residual correlations; less correlated experiments blend better."""
    oof_df = read_table(spark, data_dir, "saved_oof")
    experiments = blending.experiment_names(oof_df)
    pivoted_df = blending.pivot_predictions(
        evaluation.filter_valid_predictions(oof_df), experiments
    )
    return blending.correlate_residuals(pivoted_df, experiments)


def blend_saved_oof(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = SAVED_WEIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Blend the saved predictions for each home, and write a report of misaligned homes."""
    blending.validate_weights(weights)
    with publish(spark, output_dir, "saved_blend") as output:
        matched_df = checkpoint_dataframe(
            _read_matched_predictions(spark, data_dir, list(weights))
        )
        output.write_csv("misaligned", blending.filter_misaligned(matched_df))
    return (
        blending.blend_predictions(blending.filter_aligned(matched_df), weights)
        .drop("predictions")
        .withColumns(error_columns())
    )


def blend_component_summary(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = SAVED_WEIGHTS
) -> DataFrame:
    """Compare a blend with its components to show whether blending reduces the error."""
    aligned_df = blending.filter_aligned(
        _read_matched_predictions(spark, data_dir, list(weights))
    )
    return blending.component_summary(aligned_df, weights)


def blend_holdout_metrics(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = SAVED_WEIGHTS
) -> DataFrame:
    """Score a blend and its components on the holdout set, which is not used for selection."""
    holdout_df = read_table(spark, data_dir, "saved_holdout").withColumn(
        "fold", F.lit(0)
    )
    blending.require_experiments(holdout_df, list(weights))
    aligned_df = blending.filter_aligned(
        blending.align_predictions(holdout_df, list(weights))
    )
    return evaluation.compute_metrics(
        blending.explode_components(aligned_df, weights), ["component", "weight"]
    )


def two_model_weight_grid(
    spark: SparkSession,
    data_dir: str,
    experiments: Mapping[str, str] = PAIR,
    steps: int = PAIR_STEPS,
) -> DataFrame:
    """Score the weight grid for two experiments."""
    return _build_named_weight_grid(spark, data_dir, experiments, steps)


def three_model_weight_grid(
    spark: SparkSession,
    data_dir: str,
    experiments: Mapping[str, str] = TRIO,
    steps: int = TRIO_STEPS,
) -> DataFrame:
    """Score the weight grid for three experiments, showing how little the exact weights matter."""
    return _build_named_weight_grid(spark, data_dir, experiments, steps)


def cross_fitted_pair_weights(
    spark: SparkSession,
    data_dir: str,
    experiments: Mapping[str, str] = PAIR,
    steps: int = PAIR_STEPS,
) -> DataFrame:
    """Score a two-experiment blend on each fold, using weights selected on the other folds."""
    choices = select_best_weights(
        spark,
        _compute_error_products(spark, data_dir, list(experiments.values())),
        steps,
    )
    return _expand_selected_weights(
        choices.filter(F.col("scope") != "all"), experiments
    )


def optimal_blend_weights(
    spark: SparkSession, data_dir: str, experiments: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Solve for the exact optimal weights, which scales to more experiments than a grid search."""
    products = _compute_error_products(spark, data_dir, experiments)
    mean_products = products.mean()
    home_count = int(products.homes.sum())
    weights = solve_optimal_weights(mean_products)
    blend_rmse = math.sqrt(max(weights @ mean_products @ weights, 0))
    rows = [
        (name, weights[i], home_count, math.sqrt(mean_products[i, i]), blend_rmse)
        for i, name in enumerate(experiments)
    ]
    return create_small_df(
        spark,
        rows,
        "experiment string, weight double, homes bigint, own_rmse double, blend_rmse double",
    )


def select_blend_from_saved(
    spark: SparkSession,
    data_dir: str,
    experiments: Mapping[str, str] = TRIO,
    steps: int = TRIO_STEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run blend selection end to end: align the predictions, grid-search and cross-validate the
    weights, and publish the selected blend with its supporting reports."""
    with ScratchSpace(spark) as scratch:
        matched_df = scratch.save(
            _read_matched_predictions(spark, data_dir, list(experiments.values()))
        )
        return _select_blend(matched_df, experiments, steps, output_dir)


def _select_blend(
    matched_df: DataFrame,
    experiments: Mapping[str, str],
    steps: int,
    output_dir: str | None,
) -> DataFrame:
    spark = matched_df.sparkSession
    names = list(experiments.values())
    aligned_df = blending.filter_aligned(matched_df)
    products = ErrorProducts.of(aligned_df, len(names))
    choices = select_best_weights(spark, products, steps)
    scope_rows = choices.collect()
    best_weights = dict(
        zip(names, next(row.weights for row in scope_rows if row.scope == "all"))
    )
    blended_df = blending.blend_predictions(aligned_df, best_weights)
    top_weights_df = score_weight_grid(spark, products, steps).filter(
        F.col("place") <= REPORTED_MIXES
    )
    reports = {
        "residual_correlations": blending.correlate_residuals(aligned_df, names),
        "best_mixes": top_weights_df.select(
            "place", *_array_to_named_columns("weight", experiments), "rmse_log"
        ),
        "weights": create_small_df(
            spark, best_weights.items(), "experiment string, weight double"
        ),
        "fold_scores": evaluation.fold_errors(blended_df),
        "metrics": evaluation.compute_metrics(blended_df),
    }
    with publish(spark, output_dir, "blend_selection") as output:
        write_tasks = [
            partial(output.write_summary, *report) for report in reports.items()
        ]
        write_tasks.append(
            partial(
                output.write_csv, "misaligned", blending.filter_misaligned(matched_df)
            )
        )
        run_concurrently(spark, write_tasks)
    return _expand_selected_weights(
        create_small_df(spark, scope_rows, choices.schema), experiments
    )


def _read_matched_predictions(
    spark: SparkSession, data_dir: str, experiments: Sequence[str]
) -> DataFrame:
    oof_df = read_table(spark, data_dir, "saved_oof")
    blending.require_experiments(oof_df, experiments)
    return blending.align_predictions(oof_df, experiments)


def _compute_error_products(
    spark: SparkSession, data_dir: str, experiments: Sequence[str]
) -> ErrorProducts:
    matched_df = blending.align_predictions(
        read_table(spark, data_dir, "saved_oof"), experiments
    )
    return ErrorProducts.of(blending.filter_aligned(matched_df), len(experiments))


def _array_to_named_columns(
    suffix: str, experiments: Mapping[str, str]
) -> list[Column]:
    return [
        F.col(f"{suffix}s")[i].alias(f"{name}_{suffix}")
        for i, name in enumerate(experiments)
    ]


def _build_named_weight_grid(
    spark: SparkSession, data_dir: str, experiments: Mapping[str, str], steps: int
) -> DataFrame:
    grid_df = score_weight_grid(
        spark,
        _compute_error_products(spark, data_dir, list(experiments.values())),
        steps,
    )
    return grid_df.select(
        *_array_to_named_columns("step", experiments)[:-1],
        *_array_to_named_columns("weight", experiments),
        "rmse_log",
        "place",
    )


def _expand_selected_weights(
    choices: DataFrame, experiments: Mapping[str, str]
) -> DataFrame:
    return choices.select(
        "scope", *_array_to_named_columns("weight", experiments), "homes", "rmse_log"
    )
