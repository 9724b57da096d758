"""Hyperparameter search trials: storage, CV scores, leaderboards and resume planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_finite
from hearthmark.functions.statistics import array_mean, array_std
from hearthmark.operators.ordering import latest_per_key, top_per_group
from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources.folders import Folder
from hearthmark.sources.keyed_table import KeyedTable

TRIAL_KEY = ("study", "trial_no")
COMPLETE = "COMPLETE"
FINISHED_STATES = (COMPLETE, "PRUNED")
LEADERBOARD_SIZE = 15

_SCORE_DECIMALS = 9
_TRIALS_PER_BUCKET = 100_000
_PARAMETER_BINS = 4
_VARIANCE_EPSILON = 1e-12


def open_trial_store(
    folder: Folder, schema: str = TABLE_SCHEMAS["trial_log"]
) -> KeyedTable:
    """Open the keyed table in ``folder`` that stores each trial's latest state."""
    return KeyedTable(folder, schema, TRIAL_KEY, ["logged_at"])


def get_latest_trials(log_df: DataFrame) -> DataFrame:
    return latest_per_key(log_df, TRIAL_KEY, ["logged_at"])


def with_cv_scores(trials_df: DataFrame) -> DataFrame:
    """Add ``mean_cv_rmse`` and ``cv_std`` to complete trials whose fold scores are all finite."""
    scores = F.col("fold_scores")
    is_scored = (
        (F.col("trial_state") == COMPLETE)
        & (F.size(scores) > 0)
        & F.forall(scores, is_finite)
    )
    with_mean_df = trials_df.withColumn(
        "mean_cv_rmse", F.when(is_scored, array_mean(scores))
    )
    return with_mean_df.withColumn(
        "cv_std", F.when(is_scored, array_std(scores, F.col("mean_cv_rmse")))
    )


def get_top_trials(trials_df: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each study's ``top_n`` trials, with their ``place`` and ``gain`` over trial 0."""
    score = F.col("mean_cv_rmse")
    is_baseline = F.col("trial_no") == 0
    scored_df = with_cv_scores(trials_df).withColumn(
        "mean_cv_rmse", F.round(score, _SCORE_DECIMALS)
    )
    # Sort the baseline (trial 0) first so it stays among the candidates, which avoids a join.
    order_by = [~is_baseline, score, "trial_no"]
    candidates_df = top_per_group(
        scored_df.filter(score.isNotNull()), ["study"], order_by, top_n + 1
    )
    baseline_score = F.max(F.when(is_baseline, score)).over(Window.partitionBy("study"))
    return top_per_group(
        candidates_df.withColumn("gain", baseline_score - score),
        ["study"],
        order_by[1:],
        top_n,
    )


def build_resume_plan(log_df: DataFrame) -> DataFrame:
    """Return each study's resume verdict and remaining trial count.

    The verdict is 'refuse' if the study's settings changed, otherwise 'done' or 'resume'.
    """
    is_finished = F.col("trial_state").isin(*FINISHED_STATES)
    settings_hash = F.sha2("settings_json", 256)
    per_trial_df = log_df.groupBy(*TRIAL_KEY).agg(
        F.max_by(is_finished, "logged_at").alias("finished"),
        F.max("budget").alias("budget"),
        F.min(settings_hash).alias("first_settings"),
        F.max(settings_hash).alias("last_settings"),
    )
    remaining = F.col("budget") - F.col("finished_trials")
    settings_changed = F.col("changed")
    return (
        per_trial_df.groupBy("study")
        .agg(
            F.count("*").alias("trials"),
            F.count_if("finished").alias("finished_trials"),
            F.max("budget").alias("budget"),
            (~F.min("first_settings").eqNullSafe(F.max("last_settings"))).alias(
                "changed"
            ),
            (F.max("trial_no") + 1).alias("next_trial_no"),
        )
        .select(
            "study",
            "trials",
            "finished_trials",
            "budget",
            F.when(settings_changed, "refuse")
            .when(remaining <= 0, "done")
            .otherwise("resume")
            .alias("verdict"),
            F.when(~settings_changed, F.greatest(remaining, F.lit(0))).alias(
                "remaining_trials"
            ),
            "next_trial_no",
        )
    )


def with_running_best(trials_df: DataFrame) -> DataFrame:
    """Return each scored trial with its study's running best score and an ``is_new_best`` flag."""
    bucket_keys = ["study", "stretch"]
    scored_df = (
        with_cv_scores(trials_df)
        .dropna(subset="mean_cv_rmse")
        .selectExpr(
            *TRIAL_KEY,
            f"round(mean_cv_rmse, {_SCORE_DECIMALS}) AS mean_cv_rmse",
            f"trial_no DIV {_TRIALS_PER_BUCKET} AS stretch",
        )
    )
    # Split long studies into buckets, each seeded with the best score of the preceding buckets.
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_starts_df = scored_df.groupBy(*bucket_keys).agg(
        F.expr(
            f"min(min(mean_cv_rmse)) OVER (PARTITION BY study ORDER BY stretch {preceding_frame}) AS start"
        )
    )
    bucket_window = f"PARTITION BY study, stretch ORDER BY trial_no {preceding_frame}"
    previous_best = f"least(start, min(mean_cv_rmse) OVER ({bucket_window}))"
    return scored_df.join(bucket_starts_df, bucket_keys).selectExpr(
        *TRIAL_KEY,
        "mean_cv_rmse",
        f"least(mean_cv_rmse, {previous_best}) AS best_so_far",
        f"coalesce(mean_cv_rmse < {previous_best}, true) AS is_new_best",
    )


def compute_parameter_effects(trials_df: DataFrame) -> DataFrame:
    """Compute the fraction of score variance that each parameter explains on its own, per study.

    Numeric parameters are discretized into equal-width bins. The effect size is epsilon squared,
    which unlike eta squared is not inflated for parameters with many distinct values.
    """
    group_keys = ["study", "parameter"]
    params_df = (
        with_cv_scores(trials_df)
        .dropna(subset="mean_cv_rmse")
        .selectExpr(
            "study",
            "mean_cv_rmse",
            "explode(from_json(params_json, 'map<string, string>')) AS (parameter, text)",
        )
        .withColumn("number", F.col("text").try_cast("double"))
        .withColumn("number", F.when(is_finite("number"), F.col("number")))
    )
    bounds_df = params_df.groupBy(*group_keys).agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    )
    bin_index = f"least(floor(try_divide((number - low) * {_PARAMETER_BINS}, high - low)), {_PARAMETER_BINS - 1})"
    ss_within = F.sum(F.col("trials") * F.col("variance"))
    ss_between = F.expr(
        "sum(trials * mean * mean) - pow(sum(trials * mean), 2) / sum(trials)"
    )
    unexplained = F.try_divide(
        ss_within * (F.sum("trials") - 1),
        (ss_within + ss_between) * (F.sum("trials") - F.count("*")),
    )
    return (
        params_df.join(bounds_df, group_keys)
        .groupBy(*group_keys, F.expr(f"nvl2(number, string({bin_index}), text)"))
        .agg(
            F.count("*").alias("trials"),
            F.avg("mean_cv_rmse").alias("mean"),
            F.var_pop("mean_cv_rmse").alias("variance"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("trials").alias("trials"),
            F.count("*").alias("ranges"),
            F.when(
                ss_within + ss_between > _VARIANCE_EPSILON,
                F.when(unexplained > 1, 0.0).otherwise(1 - unexplained),
            ).alias("explained"),
        )
    )
