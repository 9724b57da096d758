"""Coefficient and feature importance summaries of per-fold model checkpoints."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.operators.evaluation import SCORE_DECIMALS
from hearthmark.operators.ordering import rank_summary
from hearthmark.runtime import create_small_df


def extract_coefficients(checkpoints_df: DataFrame) -> DataFrame:
    """Return (fold, term, feature, weight) for the intercept, numeric features and stored levels."""
    intercept_sql = "array(struct('(intercept)' AS term, string(NULL) AS feature, intercept AS weight))"
    numeric_sql = (
        "transform(numbers, n -> struct(n.feature AS term, n.feature, n.weight))"
    )
    levels_sql = """flatten(transform(categories, c -> zip_with(c.levels, c.weights, (level, weight) ->
        struct(c.feature || '=' || level AS term, c.feature, weight AS weight))))"""
    return checkpoints_df.selectExpr(
        "fold", f"inline(concat({intercept_sql}, {numeric_sql}, {levels_sql}))"
    )


def summarise_coefficients(checkpoints_df: DataFrame) -> DataFrame:
    """Aggregate coefficients across folds; a fold without the term is skipped, not counted as 0."""
    return (
        extract_coefficients(checkpoints_df)
        .groupBy("term", "feature")
        .agg(
            F.count("*").cast("int").alias("fold_count"),
            F.avg("weight").alias("mean_coefficient"),
            F.avg(F.abs("weight")).alias("mean_abs_coefficient"),
            F.stddev_pop("weight").alias("std_coefficient"),
            F.count_if(F.col("weight") != 0).cast("int").alias("nonzero_folds"),
        )
    )


def compute_selection_stability(checkpoints_df: DataFrame) -> DataFrame:
    """Count the folds in which a sparse model selects each encoded column and source feature."""
    scopes_sql = "stack(2, 'encoded', term, 'source', feature) AS (scope, term)"
    rate = F.col("selection_rate")
    stability = (
        F.when(rate == 0, "always_zero").when(rate == 1, "stable").otherwise("unstable")
    )
    return (
        extract_coefficients(checkpoints_df)
        .filter(F.col("feature").isNotNull())
        .selectExpr("fold", "weight", scopes_sql)
        .groupBy("scope", "term", "fold")
        .agg(F.max(F.abs("weight")).alias("size"))
        .groupBy("scope", "term")
        .agg(
            F.count("*").cast("int").alias("present_folds"),
            F.count_if(F.col("size") > 0).cast("int").alias("nonzero_folds"),
            F.avg((F.col("size") > 0).cast("double")).alias("selection_rate"),
            F.avg("size").alias("size"),
        )
        .withColumn("verdict", stability)
        .withColumn(
            "mean_abs_coefficient", F.when(F.col("scope") == "encoded", F.col("size"))
        )
        .drop("size")
    )


def rank_by_mean_gain_share(
    gains_df: DataFrame, folds: int, columns: Collection[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Rank the features in (fold, feature, gain) by their mean share of each fold's total gain.

    A feature missing from a fold counts as 0. Every name in ``columns`` gets a row, even if it has
    no gain.
    """
    gain_share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy("fold")))
    features_df = create_small_df(
        gains_df.sparkSession, [(name,) for name in columns], "feature string"
    )
    importances_df = (
        gains_df.withColumn("share", gain_share)
        .unionByName(features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg((F.sum("share") / folds).alias("importance"), *extra_aggs)
        .fillna(0)
    )
    return rank_summary(
        importances_df, F.round("importance", SCORE_DECIMALS).desc(), "feature"
    )


def compute_gain_importance(
    checkpoints_df: DataFrame,
    folds: int,
    one_hot: bool = False,
    columns: Collection[str] = (),
) -> DataFrame:
    """Rank features, or one-hot columns, by mean split gain over the boosting rounds used."""
    splits_df = checkpoints_df.selectExpr("fold", "trees_used", "inline(nodes)").filter(
        "tree <= trees_used AND feature IS NOT NULL"
    )
    if one_hot:
        splits_df = splits_df.withColumn(
            "feature", F.concat_ws("=", "feature", "levels")
        )
    gains_df = splits_df.groupBy("fold", "feature").agg(
        F.avg("gain").alias("gain"), F.count("*").alias("splits")
    )
    return rank_by_mean_gain_share(
        gains_df, folds, columns, F.sum("splits").alias("splits")
    )
