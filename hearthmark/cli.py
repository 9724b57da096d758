"""Run home-price jobs on Spark. Exits with 0 on success, 1 on failure and 130 if interrupted."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmark.learners.settings import BLEND_WEIGHTS, LEARNERS, Settings
from hearthmark.models.blend import SAVED_MODEL_WEIGHTS
from hearthmark.operators.splits import Split
from hearthmark.plans import (
    blend_choice,
    blend_selection,
    configured,
    experiments,
    exploration,
    interpretation,
    linear_studies,
    preparation,
    saved_predictions,
    scoring,
    tuning,
)
from hearthmark.session import build_session
from hearthmark.sources.folders import publish
from hearthmark.streaming import deliveries, metrics
from hearthmark.streaming import scoring as stream_scoring

log = logging.getLogger("hearthmark")

_JOB_MODULES = (
    preparation,
    exploration,
    experiments,
    configured,
    linear_studies,
    tuning,
    interpretation,
    saved_predictions,
    blend_selection,
    blend_choice,
    scoring,
    deliveries,
    metrics,
    stream_scoring,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the job modules' public functions that take (spark, data_dir)."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        options.run(build_session(), options)
    except KeyboardInterrupt:
        log.error("Interrupted.")
        return 130
    except Exception:
        log.exception("The job failed.")
        return 1
    log.info("Finished in %.1f seconds.", time.monotonic() - start_time)
    return 0


def _run_experiment(spark: SparkSession, options: argparse.Namespace) -> None:
    weights = dict(options.learner or BLEND_WEIGHTS)
    experiments.run_experiment(
        spark,
        options.data,
        weights,
        options.output,
        name=options.name,
        parameters=_collect_parameters(options),
        split=_build_split(options),
        evaluate_holdout=not options.skip_holdout,
        own_features=options.own_features,
    )


def _run_configured(spark: SparkSession, options: argparse.Namespace) -> None:
    configured.run_configured_experiments(
        spark, options.data, options.files, options.output
    ).show()


def _run_importance(spark: SparkSession, options: argparse.Namespace) -> None:
    (learner,) = (
        Settings({options.learner: 1}, parameters=_collect_parameters(options))
        .learners()
        .values()
    )
    interpretation.run_permutation_importance(
        spark, options.data, learner, options.output, _build_split(options)
    )


def _run_scoring(spark: SparkSession, options: argparse.Namespace) -> None:
    weights = dict(options.weight or SAVED_MODEL_WEIGHTS)
    scoring.score_saved_blend(
        spark, options.data, options.models, weights, options.output
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    common_kwargs = {"output_dir": options.output, "split": _build_split(options)}
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in common_kwargs.items()
        if name in job_params or "options" in job_params
    }
    result_df = job(spark, options.data, **job_kwargs, **dict(options.set))
    with publish(spark, f"{options.output}/results", options.job) as output_version:
        output_version.write_parquet("table", result_df).show()


def _build_split(options: argparse.Namespace) -> Split:
    return Split(
        options.seed,
        options.holdout_share,
        not options.keep_outliers,
        options.folds,
        options.fold_seed,
    )


def _collect_parameters(options: argparse.Namespace) -> dict[str, dict]:
    parameters = {}
    for key, value in options.set:
        learner, _, name = key.partition(".")
        parameters.setdefault(learner, {})[name] = value
    return parameters


def _assignment(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, where the value is JSON or plain text; a bare NAME defaults to 1."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value or "1")
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    paths_parser = argparse.ArgumentParser(add_help=False)
    paths_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    paths_parser.add_argument("--output", required=True, help="folder for the results")
    split_parser = argparse.ArgumentParser(add_help=False, parents=[paths_parser])
    split_parser.add_argument("--seed", type=int, default=Split.seed)
    split_parser.add_argument(
        "--holdout-share", type=float, default=Split.holdout_share
    )
    split_parser.add_argument("--keep-outliers", action="store_true")
    split_parser.add_argument("--folds", type=int, default=Split.folds)
    split_parser.add_argument("--fold-seed", type=int, default=Split.fold_seed)
    repeatable = {"type": _assignment, "action": "append", "default": []}

    parser = argparse.ArgumentParser("hearthmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    experiment_parser = subparsers.add_parser(
        "experiment", parents=[split_parser], help="train, evaluate and price"
    )
    experiment_parser.add_argument(
        "--name", help="name of the experiment and of its folder"
    )
    experiment_parser.add_argument(
        "--learner", metavar="NAME[=WEIGHT]", help="default: the blend", **repeatable
    )
    experiment_parser.add_argument(
        "--set", metavar="LEARNER.PARAMETER=VALUE", **repeatable
    )
    experiment_parser.add_argument(
        "--skip-holdout", action="store_true", help="leave it unscored"
    )
    experiment_parser.add_argument(
        "--own-features", action="store_true", help="use further columns too"
    )
    experiment_parser.set_defaults(run=_run_experiment)

    configured_parser = subparsers.add_parser(
        "configured", parents=[paths_parser], help="run settings files"
    )
    configured_parser.add_argument(
        "files", nargs="+", metavar="FILE", help="settings, or a run's record"
    )
    configured_parser.set_defaults(run=_run_configured)

    importance_parser = subparsers.add_parser(
        "importance", parents=[split_parser], help="permutation importance"
    )
    importance_parser.add_argument("--learner", required=True, choices=LEARNERS)
    importance_parser.add_argument(
        "--set", metavar="LEARNER.PARAMETER=VALUE", **repeatable
    )
    importance_parser.set_defaults(run=_run_importance)

    score_parser = subparsers.add_parser(
        "score", parents=[paths_parser], help="price homes with saved models"
    )
    score_parser.add_argument(
        "--models", help="folder of the saved models; default: --data"
    )
    score_parser.add_argument(
        "--weight", metavar="KIND=WEIGHT", help="linear, tree and network", **repeatable
    )
    score_parser.set_defaults(run=_run_scoring)

    job_parser = subparsers.add_parser(
        "run", parents=[split_parser], help="run any job and store its result"
    )
    job_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    job_parser.add_argument("--set", metavar="ARGUMENT=VALUE", **repeatable)
    job_parser.set_defaults(run=_run_job)
    return parser
