"""Clean, score, rank and audit prediction tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_finite, is_positive
from hearthmark.functions.errors import (
    PREDICTION,
    error_columns,
    is_scorable,
    log_error,
    metric_columns,
    rmse,
)
from hearthmark.functions.statistics import unique_value_or_null
from hearthmark.operators.guards import require_columns
from hearthmark.operators.ordering import rank_summary, top_per_group
from hearthmark.operators.parcels import sorted_by_score
from hearthmark.runtime import cores
from hearthmark.schema import KEY, PRICE

# Scores are compared at this precision so that floating-point noise does not affect the ranking.
SCORE_DECIMALS = 12
_SAVED_LOG_TOLERANCE = 1e-10
_AUDITED_PER_TASK = 500_000


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return at most one valid row per experiment and id, using a single shuffle.

    Exact duplicates are collapsed. Ids with conflicting rows are dropped, since there is no way to
    tell which is correct. Rows that cannot be scored are also dropped, as are rows with a null
    fold if the table has a fold column.
    """
    row = F.struct(*predictions_df.drop("experiment", KEY).columns)
    deduplicated_df = (
        predictions_df.groupBy(KEY, "experiment")
        .agg(F.min(row).alias("row"), F.max(row).alias("last"))
        .filter(F.col("row") == F.col("last"))
        .select("experiment", KEY, "row.*")
        .filter(is_scorable())
    )
    return (
        deduplicated_df.filter(F.col("fold").isNotNull())
        if "fold" in predictions_df.columns
        else deduplicated_df
    )


def compute_metrics(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return predictions_df.groupBy(*group_cols).agg(*metric_columns())


def fold_errors(predictions_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the row count and log error metrics for each fold."""
    abs_error = F.abs(log_error())
    return predictions_df.groupBy(*group_cols, "fold").agg(
        F.count("*").alias("homes"),
        rmse(abs_error).alias("rmse_log"),
        F.avg(abs_error).alias("mae_log"),
        F.max(abs_error).alias("max_abs_error_log"),
    )


def pooled_rmse() -> Column:
    """Aggregate (homes, rmse_log) rows into the pooled RMSE over all homes."""
    sum_squared_errors = F.col("homes") * F.col("rmse_log") * F.col("rmse_log")
    return F.sqrt(F.sum(sum_squared_errors) / F.sum("homes"))


def summarise_folds(
    fold_scores_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the mean and population standard deviation of fold scores, and the pooled RMSE."""
    return fold_scores_df.groupBy(*group_cols).agg(
        F.count("*").cast("int").alias("folds"),
        F.sum("homes").alias("homes"),
        F.avg("rmse_log").alias("mean_cv_rmse"),
        F.stddev_pop("rmse_log").alias("cv_std"),
        pooled_rmse().alias("oof_rmse"),
        *extra_aggs,
    )


def worst_error_order() -> list[Column]:
    return [F.desc("abs_error_log"), F.asc(KEY)]


def list_prediction_errors(predictions_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and all error columns, sorted by descending absolute log error."""
    selected_df = predictions_df.selectExpr(
        *columns, f"ln({PRICE}) AS actual_log", PREDICTION
    )
    return selected_df.withColumns(error_columns()).orderBy(*worst_error_order())


def list_prediction_errors_wide(predictions_df: DataFrame, *columns: str) -> DataFrame:
    """Like ``list_prediction_errors`` for wide stored tables; compresses columns to shuffle."""
    sorted_df = sorted_by_score(
        predictions_df.selectExpr(*columns, PREDICTION), F.abs(log_error())
    )
    selected_df = sorted_df.selectExpr(
        *columns, f"ln({PRICE}) AS actual_log", PREDICTION
    )
    return selected_df.withColumns(error_columns())


def get_worst_errors(
    predictions_df: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    return top_per_group(
        predictions_df.withColumns(error_columns()),
        group_cols,
        worst_error_order(),
        limit,
    )


def build_leaderboard(
    oof_df: DataFrame, holdout_df: DataFrame, baseline: str
) -> DataFrame:
    """Rank experiments by cross-validated RMSE, adding holdout RMSE and gain over the baseline."""
    score = F.col("mean_cv_rmse")
    baseline_score = F.max(F.when(F.col("experiment") == baseline, score)).over(
        Window.partitionBy()
    )
    holdout_scores_df = holdout_df.groupBy("experiment").agg(
        rmse(log_error()).alias("holdout_rmse")
    )
    leaderboard_df = (
        summarise_folds(fold_errors(oof_df, ["experiment"]), ["experiment"])
        .drop("homes", "oof_rmse")
        .join(holdout_scores_df, "experiment", "left")
        .withColumn(
            "cv_gain_pct", F.try_divide(100 * (baseline_score - score), baseline_score)
        )
    )
    return rank_summary(leaderboard_df, F.round(score, SCORE_DECIMALS), "experiment")


def audit_splits(
    oof_df: DataFrame, holdout_df: DataFrame, homes: DataFrame, num_folds: int
) -> DataFrame:
    """Count each experiment's leaked, multi-fold and unknown ids, and homes with no prediction.

    Rows are repartitioned by id, with the partition count scaled to the row count, so the
    aggregation and the join reuse the same shuffle.
    """
    fold, in_oof = F.col("fold"), F.col("in_oof")
    # Bit f marks fold f; bit 0 marks a fold that is null or out of range.
    fold_bit = F.expr(f"shiftleft(1L, if(fold BETWEEN 1 AND {num_folds}, fold, 0))")
    predictions_df = oof_df.select(
        "experiment", KEY, fold, F.lit(True).alias("in_oof")
    ).unionByName(
        holdout_df.select("experiment", KEY, F.lit(False).alias("in_oof")),
        allowMissingColumns=True,
    )
    home_count = homes.count()
    num_partitions = max(
        cores(homes.sparkSession),
        (predictions_df.count() + home_count) // _AUDITED_PER_TASK,
    )
    home_ids_df = homes.select(KEY, F.lit(True).alias("sold")).repartition(
        num_partitions, KEY
    )
    per_id_df = (
        predictions_df.repartition(num_partitions, KEY)
        .groupBy("experiment", KEY)
        .agg(
            F.bool_or(in_oof).alias("oof"),
            F.bool_or(~in_oof).alias("holdout"),
            (F.min(fold) < F.max(fold)).alias("multi_fold"),
            F.bit_or(F.when(in_oof, fold_bit).otherwise(0)).alias("fold_bits"),
        )
    )
    return (
        per_id_df.join(home_ids_df.hint("merge"), KEY, "left")
        .groupBy("experiment")
        .agg(
            F.count_if("oof").alias("oof_ids"),
            F.count_if("holdout").alias("holdout_ids"),
            F.count_if(F.col("oof") & F.col("holdout")).alias("leaked_ids"),
            F.count_if(F.col("sold").isNull()).alias("unknown_ids"),
            (home_count - F.count("sold")).alias("uncovered_ids"),
            F.count_if("multi_fold").alias("multi_fold_ids"),
            (F.bit_or("fold_bits") == 2 ** (num_folds + 1) - 2).alias("folds_complete"),
        )
    )


def audit_alignment(oof_df: DataFrame, baseline: str) -> DataFrame:
    """Count, per experiment, the ids failing each check required to blend it with the baseline."""
    require_columns(
        oof_df, ["experiment", KEY, PRICE, "fold", "actual_log", PREDICTION]
    )
    log_price = F.ln(PRICE)
    is_close = F.abs(F.col("actual_log") - log_price) <= _SAVED_LOG_TOLERANCE * (
        1 + F.abs(log_price)
    )
    per_id_df = oof_df.groupBy("experiment", KEY).agg(
        F.count("*").alias("rows"),
        F.bool_or(~is_finite(PREDICTION)).alias("non_finite"),
        F.bool_or(~(is_positive(PRICE) & is_finite("actual_log") & is_close)).alias(
            "bad_log"
        ),
        unique_value_or_null("fold").alias("fold"),
        unique_value_or_null(PRICE).alias("price"),
    )
    baseline_df = per_id_df.filter(F.col("experiment") == baseline).select(
        KEY, F.struct("fold", "price").alias("expected")
    )
    in_baseline = F.col("expected").isNotNull()

    def count_mismatches(name: str) -> Column:
        return F.count_if(
            in_baseline
            & F.coalesce(F.col(name) != F.col("expected")[name], F.lit(True))
        )

    violation_counts = {
        "repeated_ids": F.count_if(F.col("rows") > 1),
        "non_finite_ids": F.count_if("non_finite"),
        "bad_log_ids": F.count_if("bad_log"),
        # The baseline matches all of its own ids, so the maximum match count is its id count.
        "missing_ids": F.max(F.count_if(in_baseline)).over(Window.partitionBy())
        - F.count_if(in_baseline),
        "extra_ids": F.count_if(~in_baseline),
        "fold_mismatch_ids": count_mismatches("fold"),
        "price_mismatch_ids": count_mismatches("price"),
    }
    return (
        per_id_df.join(baseline_df, KEY, "left")
        .groupBy("experiment")
        .agg(
            F.sum("rows").alias("saved_rows"),
            *[c.alias(name) for name, c in violation_counts.items()],
        )
        .withColumn("aligned", F.greatest(*violation_counts) == 0)
    )
