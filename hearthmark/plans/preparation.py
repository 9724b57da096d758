"""Data preparation jobs: CSV ingestion, cleaning, splitting and per-fold preprocessing."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from hearthmark.functions.columns import safe_folder_name
from hearthmark.operators import cleaning, encoding, fold_statistics, recipes
from hearthmark.operators.guards import require_sound_homes
from hearthmark.operators.profiling import audit_scoring_input
from hearthmark.operators.splits import (
    Split,
    assign_development_folds,
    filter_by_side,
    require_valid_assignment,
    with_fold,
    with_side,
)
from hearthmark.runtime import (
    DataError,
    collect_at_most,
    run_concurrently,
    persisted,
    create_small_df,
    spread,
)
from hearthmark.schema import CATEGORICAL_FEATURES, FEATURES, KEY, NUMERIC_FEATURES
from hearthmark.sources import deliveries
from hearthmark.sources.folders import Folder, publish
from hearthmark.sources.tables import read_table

LIST_LIMIT = 10_000


def read_development(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Read the development set with fold assignments, the common input for fitting jobs."""
    return assign_development_folds(read_table(spark, data_dir, "homes_sold"), split)


def load_home_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the table of raw CSV lines into typed records, with features packed into two arrays."""
    homes = load_lines(read_table(spark, data_dir, "home_csv_lines"), output_dir)
    return deliveries.with_feature_arrays(homes, "file_name", "line_no", KEY)


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files in a directory into typed home records."""
    return load_lines(deliveries.read_lines(spark, data_dir), output_dir)


def load_lines(lines: DataFrame, output_dir: str | None) -> DataFrame:
    """Write accepted homes and rejected lines, and reconcile their row counts with the input."""
    spark = lines.sparkSession
    folder = Folder.for_output(spark, output_dir, "deliveries")
    with folder.new_edition() as run_folder, persisted(
        deliveries.parse_lines(lines)
    ) as parsed:
        input_count, header_count = parsed.selectExpr(
            "count(*)", "count_if(line_no = 1)"
        ).first()
        tables = {
            "homes": deliveries.get_accepted_homes(parsed).drop("exported_at"),
            "rejected": deliveries.get_rejected_lines(parsed),
        }
        write_tasks = [
            partial(run_folder.write_parquet, *table) for table in tables.items()
        ]
        homes, rejected = run_concurrently(spark, write_tasks)
        written_count = sum(run_concurrently(spark, [homes.count, rejected.count]))
        if header_count + written_count != input_count:
            raise DataError(
                f"Of {input_count} lines, {header_count} are headers and {written_count} were written."
            )
    return homes


def holdout_split(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Assign a fraction of homes to the holdout; remove large, low-priced outliers from the rest."""
    homes = read_table(spark, data_dir, "homes_sold")
    assignments = with_side(homes, split).select(KEY, "side")
    require_valid_assignment(homes, assignments, "side")
    return assignments


def assign_folds(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Assign each development home to a cross-validation fold, shared by all learners."""
    development = filter_by_side(
        with_side(read_table(spark, data_dir, "homes_sold"), split), "development"
    )
    assignments = with_fold(development, split).select(KEY, "fold")
    require_valid_assignment(
        development, assignments, "fold", range(1, split.folds + 1)
    )
    return assignments


def remove_listed_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each manually curated exclusion list separately and write the remaining homes.

    A list containing unknown ids was probably built for another dataset, so it is rejected and
    those ids are written instead.
    """
    homes, exclusion_lists = (
        read_table(spark, data_dir, name) for name in ("homes_sold", "outlier_lists")
    )
    matched = cleaning.match_listed_ids(homes, exclusion_lists)
    validation_df = cleaning.validate_exclusion_lists(matched, homes.count())
    results_df = validation_df.withColumn("folder", safe_folder_name("list_name"))
    results = collect_at_most(results_df, LIST_LIMIT, "lists")
    valid_lists = [row for row in results if row.verdict == "applied"]
    homes = spread(homes)

    # Write each list separately: a single partitioned write would sort a copy of the homes per list.
    def write_remaining(run_folder: Folder, row: Row) -> None:
        remaining = cleaning.apply_exclusion_lists(
            homes, exclusion_lists, [row.list_name], row.listed_ids
        )
        run_folder.write_parquet(f"homes/list={row.folder}", remaining)

    with publish(spark, output_dir, "outlier_removal") as run_folder:
        missing_ids = matched.filter("missing").drop("missing")
        write_tasks = [partial(write_remaining, run_folder, row) for row in valid_lists]
        run_concurrently(
            spark,
            [
                *write_tasks,
                partial(run_folder.write_parquet, "missing_ids", missing_ids),
            ],
        )
        run_folder.write_text("homes/_SUCCESS", "")
    return create_small_df(spark, results, results_df.schema).drop("folder")


def fill_structural_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical columns where null can mean "not present", with those nulls labelled."""
    structural_columns = [
        name for rule in cleaning.ABSENCE_RULES for name in rule.categories
    ]
    homes = read_table(spark, data_dir, "homes_sold")
    return cleaning.fill_structural(homes).select(KEY, *structural_columns)


def encode_quality_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the quality grades so that distances between homes reflect grade order."""
    ranks = [
        cleaning.ordinal_rank(name).alias(f"{name}_rank") for name in cleaning.RANKS
    ]
    return cleaning.fill_structural(read_table(spark, data_dir, "homes_sold")).select(
        KEY, *ranks
    )


def fold_numeric_statistics(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Fit per-fold imputation and scaling statistics for the numeric features and the log price."""
    training_df = recipes.Recipe(NUMERIC_FEATURES).training_frame(
        read_development(spark, data_dir, split)
    )
    stats = fold_statistics.compute_numeric_statistics(
        training_df, (*NUMERIC_FEATURES, recipes.TARGET), split.folds
    )
    return stats.select("fold", "feature", "missing_count", "fill", "center", "spread")


def fold_category_vocabulary(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Build each fold's categorical vocabulary, with level indices and each feature's mode."""
    training_df = recipes.Recipe(CATEGORICAL_FEATURES).training_frame(
        read_development(spark, data_dir, split)
    )
    return fold_statistics.build_vocabulary(
        training_df, CATEGORICAL_FEATURES, split.folds
    )


def prepare_linear_features(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Encode each development home as input for its fold's linear model."""
    return encoding.linear_features(
        read_development(spark, data_dir, split), split.folds
    )


def prepare_forest_features(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Encode each development home as input for its fold's random forest."""
    return encoding.forest_features(
        read_development(spark, data_dir, split), split.folds
    )


def prepare_boosting_features(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Encode each development home as null-free input for boosting with native categoricals."""
    return encoding.boosting_features(
        read_development(spark, data_dir, split), split.folds
    )


def prepare_network_features(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Encode each development home as input for its fold's neural network."""
    return encoding.network_features(
        read_development(spark, data_dir, split), split.folds
    )


def scoring_input_audit(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Audit unpriced homes for missing values and category levels unseen in training."""
    sold = read_table(spark, data_dir, "homes_sold", strict=True)
    unpriced = read_table(spark, data_dir, "homes_unpriced", strict=True)
    validation_tasks = [
        partial(with_side, sold, split),
        partial(require_sound_homes, unpriced),
    ]
    split_df, _ = run_concurrently(spark, validation_tasks)
    development = filter_by_side(split_df, "development")
    return audit_scoring_input(
        *map(cleaning.fill_structural, (development, unpriced)), FEATURES
    )
