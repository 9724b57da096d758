"""Explode learning curves and apply the early-stopping rule to them, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_curve_steps(curves_df: DataFrame) -> DataFrame:
    """Return one row per fold and 1-based ``step``."""
    points = F.posexplode(F.arrays_zip("train_rmse", "validation_rmse")).alias(
        "position", "point"
    )
    return curves_df.select("experiment", "fold", "learner", points).select(
        "experiment",
        "fold",
        (F.col("position") + 1).alias("step"),
        "learner",
        "point.*",
    )


def find_best_steps(curves_df: DataFrame) -> DataFrame:
    """Find each curve's best step by replaying early stopping. A new best must improve validation
    RMSE by more than ``min_delta``, and the run stops ``patience`` steps after the best.
    """

    def build_state(best_step: Column, steps_run: Column) -> Column:
        return F.struct(best_step.alias("best_step"), steps_run.alias("steps_run"))

    def has_stopped(state: Column) -> Column:
        return F.coalesce(
            state["steps_run"] - state["best_step"] >= F.col("patience"), F.lit(False)
        )

    def update_state(state: Column, score: Column) -> Column:
        step = state["steps_run"] + 1
        threshold = F.element_at("validation_rmse", state["best_step"]) - F.col(
            "min_delta"
        )
        best_step = F.when(score < threshold, step).otherwise(state["best_step"])
        return F.when(has_stopped(state), state).otherwise(build_state(best_step, step))

    remaining_scores = F.slice("validation_rmse", 2, F.size("validation_rmse"))
    final_state = F.aggregate(
        remaining_scores, build_state(F.lit(1), F.lit(1)), update_state
    )
    return curves_df.withColumn("run", final_state).select(
        "experiment",
        "fold",
        "run.*",
        has_stopped(F.col("run")).alias("stopped_early"),
        *[
            F.element_at(metric, F.col("run.best_step")).alias(metric)
            for metric in ("train_rmse", "validation_rmse")
        ],
    )
