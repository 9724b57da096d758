"""Exploratory analysis of sold homes: one job per report section, plus the full report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.operators import association, cleaning, distributions, profiling
from hearthmark.operators.guards import require_positive_prices
from hearthmark.operators.recipes import TARGET
from hearthmark.operators.splits import Split, filter_by_side, with_side
from hearthmark.runtime import run_concurrently, create_small_df
from hearthmark.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    KEY,
    NUMERIC_FEATURES,
    PRICE,
)
from hearthmark.sources.folders import ScratchSpace, publish
from hearthmark.sources.tables import read_table

SALE_TERMS = ("sale_type", "sale_condition")
REVIEW_COLUMNS = (
    *SALE_TERMS,
    "neighborhood",
    "overall_qual",
    "gr_liv_area",
    "lot_area",
    "total_bsmt_sf",
    "year_built",
    "yr_sold",
)
HISTOGRAM_NUMBERS = (
    PRICE,
    "gr_liv_area",
    "lot_area",
    "total_bsmt_sf",
    "first_flr_sf",
    "garage_area",
    "mas_vnr_area",
)
BOX_CATEGORIES = ("neighborhood", *cleaning.RANKS)
MATRIX_NUMBERS = 15


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feature with its kind (numeric or categorical), data type and row count."""
    return profiling.column_overview(_sold(spark, data_dir), FEATURES)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by all columns, by all columns except the id, and by features only."""
    return profiling.count_duplicates(_sold(spark, data_dir), FEATURES)


def feature_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant and near-constant features by the share of their most frequent value."""
    homes = _sold(spark, data_dir)
    counts = (
        profiling.value_counts(homes, cols)
        for cols in (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    )
    return profiling.compute_dominant_values(*counts)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per feature, separating structural nulls (e.g. no garage) from unknown values."""
    return profiling.missing_values(_sold(spark, data_dir), FEATURES)


def unexplained_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List homes with unexpected nulls in their basement or veneer columns."""
    return _find_unexplained_missing(_sold(spark, data_dir))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homes per raw category level, keeping null distinct from 'None' and 'Unknown'."""
    return _format_level_counts(
        profiling.value_counts(_sold(spark, data_dir), CATEGORICAL_FEATURES)
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature, including its skewness before and after a log transform."""
    return profiling.profile_numeric_columns(
        profiling.value_counts(_sold(spark, data_dir), NUMERIC_FEATURES)
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and distinct counts of the numeric features and price using sketches."""
    return profiling.approx_profile_numeric_columns(
        _sold(spark, data_dir), (*NUMERIC_FEATURES, PRICE)
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw and log price distributions, which motivate training on log price."""
    homes = _sold(spark, data_dir)
    require_positive_prices(homes)
    return distributions.describe_price(distributions.price_counts(homes))


def price_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List low and high log-price outliers, with context columns for manual review."""
    homes = _sold(spark, data_dir)
    return _find_price_outliers(homes, distributions.price_counts(homes))


def large_home_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List very large homes with their price per square foot, flagging cheap ones as suspicious."""
    return _find_large_homes(_sold(spark, data_dir))


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and log-scale histograms of the price and the main area features."""
    counts = profiling.value_counts(_sold(spark, data_dir), HISTOGRAM_NUMBERS)
    return distributions.histograms(counts)


def sale_terms_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by type and condition, with totals."""
    return profiling.crosstab(_sold(spark, data_dir), *SALE_TERMS)


def sale_terms_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean price by sale type and condition."""
    return distributions.price_summary(_sold(spark, data_dir), SALE_TERMS)


def category_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the log price per neighborhood and per quality grade."""
    return distributions.box_plot_stats(_sold(spark, data_dir), BOX_CATEGORIES)


def category_eta_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by the share of log-price variance they explain (eta squared)."""
    level_moments = association.level_moments(
        _sold(spark, data_dir), CATEGORICAL_FEATURES, TARGET
    )
    return association.eta_squared(level_moments)


def category_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairs of categorical features by Cramer's V; a high value indicates redundancy."""
    return association.cramers_v(_sold(spark, data_dir), CATEGORICAL_FEATURES)


def numeric_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by their absolute correlation with the log price."""
    return association.target_correlations(
        _sold(spark, data_dir), NUMERIC_FEATURES, TARGET
    )


def top_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the log price and its most correlated numeric features."""
    return _compute_top_correlation_matrix(
        _sold(spark, data_dir), numeric_target_correlation(spark, data_dir)
    )


def explore_development_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Write every report section for the development set and return the key findings as one row.

    The holdout set is excluded so that decisions based on the report cannot bias its score.
    """
    development = filter_by_side(
        with_side(_sold(spark, data_dir), split), "development"
    )
    with ScratchSpace(spark) as scratch, publish(
        spark, output_dir, "exploration"
    ) as run_folder:
        builders = _get_section_builders(scratch.save(development), scratch)

        def write_section(name: str) -> DataFrame:
            return run_folder.write_parquet(name, builders[name]())

        section_dfs = run_concurrently(
            spark, [partial(write_section, name) for name in builders]
        )
        return run_folder.write_parquet(
            "findings", _summarise_findings(spark, dict(zip(builders, section_dfs)))
        )


def _get_section_builders(
    homes: DataFrame, scratch: ScratchSpace
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report section, materializing four shared aggregates once."""
    aggregates = [
        profiling.value_counts(homes, NUMERIC_FEATURES),
        association.level_moments(homes, CATEGORICAL_FEATURES, TARGET),
        distributions.price_counts(homes),
        association.target_correlations(homes, NUMERIC_FEATURES, TARGET),
    ]
    save_tasks = [partial(scratch.save, df) for df in aggregates]
    numeric_counts, level_moments, price_counts, correlations = run_concurrently(
        homes.sparkSession, save_tasks
    )
    histogram_input = numeric_counts.unionByName(
        price_counts.withColumn("feature", F.lit(PRICE))
    )
    histogram_input = histogram_input.filter(F.col("feature").isin(*HISTOGRAM_NUMBERS))
    return {
        "correlation_matrix": lambda: _compute_top_correlation_matrix(
            homes, correlations
        ),
        "pair_association": lambda: association.cramers_v(homes, CATEGORICAL_FEATURES),
        "box_figures": lambda: distributions.box_plot_stats(homes, BOX_CATEGORIES),
        "price": lambda: distributions.describe_price(price_counts),
        "price_outliers": lambda: _find_price_outliers(homes, price_counts),
        "eta_squared": lambda: association.eta_squared(level_moments),
        "duplicates": lambda: profiling.count_duplicates(homes, FEATURES),
        "dominance": lambda: profiling.compute_dominant_values(
            numeric_counts, level_moments
        ),
        "missing_values": lambda: profiling.missing_values(homes, FEATURES),
        "numeric_profile": lambda: profiling.profile_numeric_columns(numeric_counts),
        "histograms": lambda: distributions.histograms(histogram_input),
        "correlations": lambda: correlations,
        "sale_terms_counts": lambda: profiling.crosstab(homes, *SALE_TERMS),
        "sale_terms_prices": lambda: distributions.price_summary(homes, SALE_TERMS),
        "level_counts": lambda: _format_level_counts(level_moments),
        "large_homes": lambda: _find_large_homes(homes),
        "unexplained_missing": lambda: _find_unexplained_missing(homes),
        "overview": lambda: profiling.column_overview(homes, FEATURES),
    }


def _summarise_findings(
    spark: SparkSession, sections: dict[str, DataFrame]
) -> DataFrame:
    def max_where(condition: str, **exprs: str) -> list[str]:
        return [
            f"max({sql}) FILTER (WHERE {condition}) AS {name}"
            for name, sql in exprs.items()
        ]

    outlier_count_sql = "low_outliers + high_outliers"
    metrics_by_section = {
        "overview": ["max(homes) AS homes"],
        "duplicates": [
            *max_where("scope = 'without_id'", duplicates_without_id="duplicates"),
            *max_where("scope = 'features_only'", duplicates_by_features="duplicates"),
        ],
        "dominance": [
            "count_if(verdict = 'constant') AS constant_features",
            "count_if(verdict = 'near_constant') AS near_constant_features",
        ],
        "missing_values": [
            "sum(missing_count) AS missing_values",
            "sum(unknown_count) AS unknown_values",
        ],
        "price": [
            *max_where("scaling = 'raw'", price_skewness="skewness"),
            *max_where("scaling = 'log'", log_skewness="skewness"),
            *max_where("scaling = 'raw'", price_outliers=outlier_count_sql),
            *max_where("scaling = 'log'", log_outliers=outlier_count_sql),
        ],
        "correlations": max_where(
            "place = 1", top_number="feature", top_correlation="correlation"
        ),
        "eta_squared": max_where(
            "place = 1", top_category="feature", top_eta_squared="eta_squared"
        ),
        "pair_association": ["max(cramers_v) AS top_cramers_v"],
    }
    metric_dfs = [
        sections[name].selectExpr(*columns)
        for name, columns in metrics_by_section.items()
    ]
    values = [
        value
        for row in run_concurrently(spark, [df.first for df in metric_dfs])
        for value in row
    ]
    return create_small_df(
        spark, [tuple(values)], ", ".join(df.schema.toDDL() for df in metric_dfs)
    )


def _sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "homes_sold").withColumn(TARGET, F.ln(PRICE))


def _find_unexplained_missing(homes: DataFrame) -> DataFrame:
    detail_columns = (
        "bsmt_qual",
        "bsmt_exposure",
        "total_bsmt_sf",
        "mas_vnr_type",
        "mas_vnr_area",
    )
    return cleaning.find_unexplained_missing(homes).select(
        KEY, "finding", *detail_columns
    )


def _format_level_counts(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("feature", "value AS level_name", "homes")


def _find_price_outliers(homes: DataFrame, price_counts: DataFrame) -> DataFrame:
    outliers = distributions.price_outliers(homes, price_counts)
    return outliers.select(KEY, "direction", PRICE, *REVIEW_COLUMNS)


def _find_large_homes(homes: DataFrame) -> DataFrame:
    return homes.filter(cleaning.is_large()).select(
        KEY,
        PRICE,
        (F.col(PRICE) / F.col("gr_liv_area")).alias("price_per_sqft"),
        cleaning.is_large_and_cheap().alias("suspicious"),
        *REVIEW_COLUMNS,
    )


def _compute_top_correlation_matrix(
    homes: DataFrame, correlations: DataFrame
) -> DataFrame:
    top_rows = correlations.filter(F.col("place") <= MATRIX_NUMBERS).collect()
    return association.correlation_matrix(
        homes, [TARGET, *(row.feature for row in top_rows)]
    )
