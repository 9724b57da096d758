"""Exact quartiles, outlier fences, histograms and box-plot statistics.

Rows are pre-aggregated into frequency tables, so very frequent values or groups do not cause data
skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.functions.statistics import (
    weighted_mean,
    weighted_skewness,
    count_where,
)
from hearthmark.operators.cleaning import ABSENCE_RULE_BY_COLUMN, RANKS, ordinal_rank
from hearthmark.operators.ordering import exact_quantile, with_cumulative_counts
from hearthmark.schema import PRICE

FENCE_FACTOR = 1.5
HISTOGRAM_BINS = 30


def price_counts(homes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return homes.groupBy(*group_cols, F.col(PRICE).alias("value")).agg(
        F.count("*").alias("homes")
    )


def compute_iqr_fences(
    counts_df: DataFrame, group_cols: Sequence[str], scale: str = "double"
) -> DataFrame:
    """Compute the quartiles and IQR fences for each group in a frequency table."""
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    fence_offset = FENCE_FACTOR * (F.col("q3") - F.col("q1"))
    return (
        with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(*[exact_quantile(q, scale).alias(name) for name, q in quantiles.items()])
        .withColumns(
            {
                "lower_fence": F.col("q1") - fence_offset,
                "upper_fence": F.col("q3") + fence_offset,
            }
        )
    )


def describe_price(counts_df: DataFrame) -> DataFrame:
    """Compute raw and log moments, quartiles, fences and outlier counts from ``price_counts``."""

    def unpivot_scales(df: DataFrame) -> DataFrame:
        scaled_df = df.withColumns(
            {"raw": F.col("value").cast("double"), "log": F.ln("value")}
        )
        return scaled_df.unpivot(
            df.drop("value").columns, ["raw", "log"], "scaling", "value"
        )

    def to_dollars(fence_col: str) -> Column:
        return F.when(F.col("scaling") == "log", F.exp(fence_col)).otherwise(
            F.col(fence_col)
        )

    value = F.col("value")
    mean = F.col("center")
    n = F.sum("homes")
    prices_df = unpivot_scales(counts_df)
    means_df = prices_df.groupBy("scaling").agg(weighted_mean(value).alias("center"))
    # Safe to broadcast: one row per scaling.
    bounds_df = F.broadcast(
        compute_iqr_fences(prices_df, ["scaling"]).join(means_df, "scaling")
    )
    return (
        prices_df.join(bounds_df, "scaling")
        .groupBy("scaling")
        .agg(
            n.alias("homes"),
            F.first(mean).alias("mean"),
            F.sqrt(F.try_divide(n * weighted_mean((value - mean) ** 2), n - 1)).alias(
                "std"
            ),
            F.min(value).alias("minimum"),
            *[F.first(name).alias(name) for name in ("q1", "median", "q3")],
            F.max(value).alias("maximum"),
            weighted_skewness(value, mean).alias("skewness"),
            *[F.first(name).alias(name) for name in ("lower_fence", "upper_fence")],
            count_where(value < F.col("lower_fence")).alias("low_outliers"),
            count_where(value > F.col("upper_fence")).alias("high_outliers"),
        )
        .withColumn("lower_fence_price", to_dollars("lower_fence"))
        .withColumn("upper_fence_price", to_dollars("upper_fence"))
    )


def price_outliers(homes: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return homes outside the log-price IQR fences of ``price_counts``, with the ``direction``."""
    bounds = compute_iqr_fences(counts_df, [], "ln").first()
    is_low = F.ln(PRICE) < bounds.lower_fence
    is_high = F.ln(PRICE) > bounds.upper_fence
    return homes.filter(is_low | is_high).withColumn(
        "direction", F.when(is_low, "low").otherwise("high")
    )


def price_summary(homes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, median price and mean price per group, excluding null grouping keys."""
    counts_df = price_counts(homes.dropna(subset=list(group_cols)), group_cols)
    total_price = F.sum(F.col("value").cast("double") * F.col("homes"))
    return (
        with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("homes").alias("homes"),
            exact_quantile(0.5).alias("median_price"),
            (total_price / F.sum("homes")).alias("mean_price"),
        )
    )


def histograms(frequencies_df: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width raw and log histograms per feature; the last bin is right-inclusive."""
    group_cols = ["feature", "scaling"]
    value = F.col("value")
    low = F.col("low")
    log_value = F.when(F.col("feature") == PRICE, F.ln(value)).when(
        value >= 0, F.log1p(value)
    )
    counts_df = (
        frequencies_df.withColumns({"raw": value.cast("double"), "log": log_value})
        .unpivot(["feature", "homes"], ["raw", "log"], "scaling", "value")
        .filter(value.isNotNull())
    )
    padding = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy(*group_cols).agg(
        (F.min(value) - padding).alias("low"), (F.max(value) + padding).alias("high")
    )
    range_width = F.col("high") - low
    bin_number = F.least(
        F.floor((value - low) * num_bins / range_width) + 1, F.lit(num_bins)
    )
    # Safe to broadcast: the ranges have two rows per numeric feature.
    bin_counts_df = (
        counts_df.join(F.broadcast(ranges_df), group_cols)
        .groupBy(*group_cols, bin_number.cast("int").alias("bin_no"))
        .agg(F.sum("homes").alias("homes"))
    )
    return (
        ranges_df.withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(num_bins))))
        .join(bin_counts_df, [*group_cols, "bin_no"], "left")
        .select(
            *group_cols,
            "bin_no",
            (low + range_width * (F.col("bin_no") - 1) / num_bins).alias("lower_edge"),
            (low + range_width * F.col("bin_no") / num_bins).alias("upper_edge"),
            F.coalesce("homes", F.lit(0)).alias("homes"),
        )
    )


def box_plot_stats(homes: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute the quartiles and whiskers of the log price for each category level.

    Ordinal features keep only recognised grades and are ordered by grade; the others by median.
    """

    def build_level_struct(name: str) -> Column:
        is_ordinal = name in RANKS
        grade = ordinal_rank(name) if is_ordinal else F.when(F.col(name).isNotNull(), 0)
        return F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("level_name"),
            grade.alias("grade"),
        )

    group_cols = ["feature", "level_name", "grade"]
    fill_values = {
        c: ABSENCE_RULE_BY_COLUMN[c].label
        for c in categories
        if c in RANKS and c in ABSENCE_RULE_BY_COLUMN
    }
    levels_df = homes.fillna(fill_values).select(
        PRICE, F.inline(F.array(*map(build_level_struct, categories)))
    )
    counts_df = price_counts(levels_df.filter(F.col("grade").isNotNull()), group_cols)
    log_price = F.ln("value")
    inlier_log_price = F.when(
        log_price.between(F.col("lower_fence"), F.col("upper_fence")), log_price
    )
    window = Window.partitionBy("feature").orderBy(
        "grade", F.round("median", 9), "level_name"
    )
    stat_cols = ["homes", "q1", "median", "q3", "low_whisker", "high_whisker"]
    return (
        counts_df.join(compute_iqr_fences(counts_df, group_cols, "ln"), group_cols)
        .groupBy(*group_cols, "q1", "median", "q3")
        .agg(
            F.sum("homes").alias("homes"),
            F.min(inlier_log_price).alias("low_whisker"),
            F.max(inlier_log_price).alias("high_whisker"),
        )
        .select(
            "feature",
            "level_name",
            F.row_number().over(window).alias("place"),
            *stat_cols,
        )
    )
