"""Hyperparameter tuning jobs, and reports on trial logs and training histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.learners.searches import (
    FOREST_SEARCH,
    NATIVE_BOOSTING_SEARCH,
    ONEHOT_BOOSTING_SEARCH,
    LatinHypercubeSearch,
)
from hearthmark.learners.studies import run_study
from hearthmark.operators import curves, trials
from hearthmark.operators.splits import Split
from hearthmark.plans.preparation import read_development
from hearthmark.sources import histories
from hearthmark.sources.folders import Folder, publish
from hearthmark.sources.tables import read_table

_SCORES = ("fold_scores", "mean_cv_rmse", "cv_std")


def tune(
    spark: SparkSession,
    data_dir: str,
    search: LatinHypercubeSearch,
    budget: int,
    study: str,
    output_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Run a study on the development set up to ``budget`` total trials and publish its leaderboard.

    Rerunning with the same ``output_dir`` and ``study`` resumes the study.
    """
    study_dir = Folder.for_output(spark, output_dir, study)
    trials_df = run_study(
        read_development(spark, data_dir, split),
        split.folds,
        search,
        budget,
        study_dir / "trials",
        study,
    )
    with (study_dir / "reports").new_edition() as version:
        version.write_summary("leaders", _build_trial_leaderboard(trials_df), "place")
    return trials.with_cv_scores(trials_df)


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    budget: int = 80,
    study: str = "forest",
    search: LatinHypercubeSearch = FOREST_SEARCH,
    **options,
) -> DataFrame:
    """Tune the random forest's tree count, depth, leaf size, feature subsampling and bootstrap."""
    parameters = (
        "trees int, max_depth int, min_split int, min_leaf int, "
        "column_share string, bootstrap boolean"
    )
    return _with_parameter_columns(
        tune(spark, data_dir, search, budget, study, **options), parameters, "oof_rmse"
    )


def tune_onehot_boosting(
    spark: SparkSession,
    data_dir: str,
    budget: int = 100,
    study: str = "onehot_boosting",
    search: LatinHypercubeSearch = ONEHOT_BOOSTING_SEARCH,
    **options,
) -> DataFrame:
    """Tune learning rate, tree size, subsampling and L2 penalty for one-hot-encoded boosting."""
    parameters = "rate double, max_depth int, min_leaf int, row_share double, column_share double, l2 double"
    trials_df = tune(spark, data_dir, search, budget, study, **options)
    return _with_parameter_columns(trials_df, parameters, "best_rounds")


def tune_native_boosting(
    spark: SparkSession,
    data_dir: str,
    budget: int = 30,
    study: str = "native_boosting",
    search: LatinHypercubeSearch = NATIVE_BOOSTING_SEARCH,
    **options,
) -> DataFrame:
    """Tune tree depth and L2 leaf penalty for boosting with native categorical features."""
    trials_df = tune(spark, data_dir, search, budget, study, **options)
    return _with_parameter_columns(
        trials_df, "max_depth int, l2 double", "oof_rmse", "best_rounds"
    )


def merge_trial_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert logged state changes into the trial store and return each trial's latest state."""
    store = trials.open_trial_store(Folder.for_output(spark, output_dir, "trials"))
    store.upsert(read_table(spark, data_dir, "trial_log"))
    return trials.with_cv_scores(store.read()).select(
        *trials.TRIAL_KEY, "trial_state", "params_json", "mean_cv_rmse", "cv_std"
    )


def study_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged study's remaining trial count, or flag it as not resumable."""
    return trials.build_resume_plan(read_table(spark, data_dir, "trial_log"))


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged study's top trials and their improvement over its baseline."""
    return _build_trial_leaderboard(
        trials.get_latest_trials(read_table(spark, data_dir, "trial_log"))
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged study's running best score by trial, showing when the search plateaued."""
    return trials.with_running_best(
        trials.get_latest_trials(read_table(spark, data_dir, "trial_log"))
    )


def search_parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hyperparameter importance per logged study to show which are worth tuning."""
    return trials.compute_parameter_effects(
        trials.get_latest_trials(read_table(spark, data_dir, "trial_log"))
    )


def learning_curve_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten saved training histories into per-step errors and report invalid histories."""
    parsed_df = histories.parse_histories(
        read_table(spark, data_dir, "training_histories")
    )
    with publish(spark, output_dir, "histories") as version:
        version.write_csv("faulty", histories.faulty_histories(parsed_df))
    return curves.explode_curve_steps(histories.fold_curves(parsed_df))


def best_step_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best step and the early-stopping step of each saved learning curve."""
    parsed_df = histories.parse_histories(
        read_table(spark, data_dir, "training_histories")
    )
    return curves.find_best_steps(histories.fold_curves(parsed_df))


def _build_trial_leaderboard(trials_df: DataFrame) -> DataFrame:
    return trials.get_top_trials(trials_df).select(
        "study", "place", "trial_no", "params_json", "mean_cv_rmse", "gain"
    )


def _with_parameter_columns(
    trials_df: DataFrame, parameters: str, *extra_cols: str
) -> DataFrame:
    parsed_df = trials_df.withColumn(
        "parameters", F.from_json("params_json", parameters)
    )
    return parsed_df.select(
        F.col("trial_no").cast("int"), "parameters.*", *_SCORES, *extra_cols
    )
