"""Resumable hyperparameter searches on fixed cross-validation folds.

A trial's parameters depend only on its trial number, so a resumed study evaluates exactly the same
candidates as an uninterrupted one. Trials run as concurrent Spark jobs and are saved as they finish.
"""

import json
import math
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.learners.searches import TrialResult, LatinHypercubeSearch
from hearthmark.operators.trials import COMPLETE, open_trial_store
from hearthmark.runtime import DataError, collect_at_most, create_small_df
from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources.folders import Folder

TRIAL_STORE_SCHEMA = (
    f"{TABLE_SCHEMAS['trial_log']}, oof_rmse double, best_rounds array<int>"
)
TRIAL_LIMIT = 100_000

_CONCURRENT_JOBS = 4


def run_study(
    dev_df: DataFrame,
    n_folds: int,
    search: LatinHypercubeSearch,
    budget: int,
    folder: Folder,
    study_name: str,
) -> DataFrame:
    """Return the first ``budget`` trials, running any that are not yet stored in ``folder``."""
    spark = dev_df.sparkSession
    store = open_trial_store(folder, TRIAL_STORE_SCHEMA)
    study_filter = F.col("study") == study_name
    settings = _serialize_study_settings(dev_df, search)
    stored_trials = collect_at_most(
        store.read().filter(study_filter), TRIAL_LIMIT, "trials in one study"
    )
    if any(trial.settings_json != settings for trial in stored_trials):
        raise DataError(
            f"The study {study_name} was begun with other settings or homes."
        )
    common_fields = {
        "study": study_name,
        "trial_state": COMPLETE,
        "budget": budget,
        "settings_json": settings,
    }

    def run_trial(trial_no: int) -> dict:
        params = search.candidate(trial_no)
        return common_fields | _build_trial_record(
            trial_no, params, search.evaluate(params, dev_df, n_folds)
        )

    pending = sorted(set(range(budget)) - {trial.trial_no for trial in stored_trials})
    for trials in _run_concurrently(
        spark, [partial(run_trial, trial_no) for trial_no in pending]
    ):
        store.upsert(create_small_df(spark, trials, TRIAL_STORE_SCHEMA))
    return store.read().filter(study_filter & (F.col("trial_no") < budget))


def _serialize_study_settings(dev_df: DataFrame, search: LatinHypercubeSearch) -> str:
    """Serialize the settings that trials must share, including a hash of the data and its folds."""
    row_count, digest = dev_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    learner_type = type(search.learner).__name__
    return json.dumps(
        {"kind": learner_type, **asdict(search), "homes": row_count, "digest": digest}
    )


def _run_concurrently(
    spark: SparkSession, jobs: list[Callable[[], dict]]
) -> Iterator[list[dict]]:
    """Run jobs in a thread pool and yield their results as they complete.

    If a job fails, queued jobs are cancelled. Jobs that are already running finish and have their
    results yielded before the first error is raised.
    """
    pool = ThreadPoolExecutor(_CONCURRENT_JOBS)
    errors = []
    try:
        pending = {pool.submit(inheritable_thread_target(spark)(job)) for job in jobs}
        while pending:
            done, pending = wait(pending, return_when=FIRST_COMPLETED)
            errors += [future.exception() for future in done if future.exception()]
            if errors:
                pending = {future for future in pending if not future.cancel()}
            if trials := [future.result() for future in done if not future.exception()]:
                yield trials
    finally:
        pool.shutdown(cancel_futures=True)
    if errors:
        raise errors[0]


def _build_trial_record(trial_no: int, params: dict, result: TrialResult) -> dict:
    fold_mses = [score**2 for score in result.fold_scores]
    return {
        "trial_no": trial_no,
        "logged_at": datetime.now(UTC),
        "params_json": json.dumps(params),
        "fold_scores": result.fold_scores,
        "oof_rmse": math.sqrt(fmean(fold_mses, result.fold_homes)),
        "best_rounds": result.best_rounds,
    }
