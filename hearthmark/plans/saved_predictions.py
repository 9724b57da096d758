"""Jobs that compute errors, metrics and audits from saved experiment predictions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.columns import safe_folder_name
from hearthmark.functions.errors import PREDICTION, error_columns
from hearthmark.operators import evaluation
from hearthmark.operators.ordering import sorted_with_places
from hearthmark.operators.splits import filter_by_side
from hearthmark.runtime import DataError, run_concurrently, create_small_df
from hearthmark.schema import KEY, PRICE, TABLE_SCHEMAS
from hearthmark.sources.folders import Folder, publish, read_csv
from hearthmark.sources.histories import read_history_files
from hearthmark.sources.tables import read_table

BASELINE_EXPERIMENT = "e11_lasso"
ERROR_FILE_SCHEMA = """
    experiment string, id bigint, fold int, sale_price bigint, prediction_log double,
    prediction_price double, error_log double, abs_error_log double, error_price double,
    place bigint
"""


def read_usable_predictions(
    spark: SparkSession, data_dir: str, table: str = "saved_oof"
) -> DataFrame:
    return evaluation.filter_valid_predictions(read_table(spark, data_dir, table))


def gather_experiments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the latest run of each experiment in ``data_dir`` into these jobs' input tables.

    Publishes ``saved_oof``, ``saved_holdout`` and ``training_histories``; returns ``saved_oof``.
    """
    results_dir = Folder(spark, data_dir)
    latest_runs = {
        name: next((results_dir / name).editions(), None)
        for name in results_dir.children()
    }
    completed_runs = {
        name: run
        for name, run in latest_runs.items()
        if run and (run / "predictions").exists()
    }
    if not completed_runs:
        raise DataError(f"{data_dir} holds no finished experiment.")
    columns = [
        KEY,
        "neighborhood",
        PRICE,
        "fold",
        F.ln(PRICE).alias("actual_log"),
        PREDICTION,
    ]
    prediction_dfs = []
    history_dfs = [create_small_df(spark, [], TABLE_SCHEMAS["training_histories"])]
    for name, run in completed_runs.items():
        run_df = spark.read.parquet((run / "predictions").path)
        prediction_dfs.append(
            run_df.select("side", F.lit(name).alias("experiment"), *columns)
        )
        if (run / "history").exists():
            experiment_label = F.concat(
                F.lit(f"{name}/"), F.get_json_object("history_json", "$.model")
            )
            history_df = read_history_files(spark, (run / "history").path)
            history_dfs.append(history_df.withColumn("experiment", experiment_label))
    predictions_df = reduce(DataFrame.union, prediction_dfs)
    oof_df = filter_by_side(predictions_df, "development").drop("side")
    holdout_df = filter_by_side(predictions_df, "holdout").select(
        "experiment", KEY, PRICE, PREDICTION
    )
    with publish(spark, output_dir, "saved") as version:
        version.write_parquet(
            "training_histories.parquet", reduce(DataFrame.union, history_dfs)
        )
        version.write_parquet("saved_holdout.parquet", holdout_df)
        return version.write_parquet("saved_oof.parquet", oof_df)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight regression metrics per experiment on out-of-fold and holdout predictions."""
    oof_df, holdout_df = (
        read_usable_predictions(spark, data_dir, f"saved_{split_name}").select(
            "experiment", F.lit(split_name).alias("side"), PRICE, PREDICTION
        )
        for split_name in ("oof", "holdout")
    )
    return evaluation.compute_metrics(oof_df.union(holdout_df), ["experiment", "side"])


def fold_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row count and log error per fold to help identify underperforming folds."""
    return evaluation.fold_errors(
        read_usable_predictions(spark, data_dir), ["experiment"]
    )


def worst_errors_per_fold(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the largest prediction errors in each fold, which often explain its score."""
    worst_df = evaluation.get_worst_errors(
        read_usable_predictions(spark, data_dir), ["experiment", "fold"], count
    )
    return worst_df.select(
        "experiment", "fold", "place", KEY, PRICE, "prediction_price", "error_log"
    )


def worst_errors_overall(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each experiment's largest errors, joined with home features that may explain them."""
    detail_cols = ["gr_liv_area", "overall_qual", "sale_condition"]
    homes_df = read_table(spark, data_dir, "homes_sold").select(KEY, *detail_cols)
    worst_df = evaluation.get_worst_errors(
        read_usable_predictions(spark, data_dir), ["experiment"], count
    )
    error_cols = ["prediction_price", "error_price", "abs_error_log"]
    # Force a sort-merge join: Spark may underestimate a wide table's projection and broadcast it.
    return worst_df.join(homes_df.hint("merge"), KEY, "left").select(
        "experiment", "place", KEY, PRICE, *error_cols, *detail_cols
    )


def experiment_leaderboard(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE_EXPERIMENT
) -> DataFrame:
    """Rank experiments by cross-validation error and include their holdout error."""
    return evaluation.build_leaderboard(
        read_usable_predictions(spark, data_dir),
        read_usable_predictions(spark, data_dir, "saved_holdout"),
        baseline,
    )


def saved_split_audit(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Check each experiment's split for holdout leakage and coverage of all sold homes."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("saved_oof", "saved_holdout", "homes_sold")
    ]
    return evaluation.audit_splits(*tables, folds)


def oof_alignment_audit(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE_EXPERIMENT
) -> DataFrame:
    """Report which experiments align with the baseline for blending, and why the others do not."""
    return evaluation.audit_alignment(
        read_table(spark, data_dir, "saved_oof"), baseline
    )


def export_prediction_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each experiment's errors as CSV, largest first, superseding its previous export.

    The files are read back and validated by row count and checksum before they are published.
    """
    errors_df = (
        read_usable_predictions(spark, data_dir)
        .select("experiment", KEY, "fold", PRICE, PREDICTION)
        .withColumns(error_columns() | {"of": safe_folder_name("experiment")})
    )
    sort_order = evaluation.worst_error_order()
    with (
        sorted_with_places(errors_df, ["of"], sort_order) as ranked_df,
        publish(spark, output_dir, "prediction_errors") as version,
    ):
        version.write_csv(
            "errors", ranked_df.sortWithinPartitions("of", *sort_order), "of"
        )
        written_df = read_csv(spark, (version / "errors").path, ERROR_FILE_SCHEMA).drop(
            "of"
        )
        checksum_actions = [
            df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first
            for df in (ranked_df.drop("of"), written_df)
        ]
        if len(set(run_concurrently(spark, checksum_actions))) > 1:
            raise DataError("The error files do not read back as they were written.")
    return written_df


def read_prediction_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest error export of each experiment across all versions in ``output_dir``."""
    latest_paths = {}
    for version in Folder.for_output(spark, output_dir, "prediction_errors").editions():
        for name in (version / "errors").children():
            if name.startswith("of="):
                latest_paths.setdefault(name, (version / "errors" / name).path)
    if not latest_paths:
        return create_small_df(spark, [], ERROR_FILE_SCHEMA)
    return read_csv(spark, list(latest_paths.values()), ERROR_FILE_SCHEMA)
