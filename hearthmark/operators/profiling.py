"""Column profiling. Each profile covers all the given columns in a single aggregation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hearthmark.functions.columns import array_sql, literal_sql, name_at, quoted
from hearthmark.functions.statistics import (
    weighted_mean,
    weighted_skewness,
    count_where,
)
from hearthmark.operators.cleaning import ABSENCE_RULE_BY_COLUMN
from hearthmark.runtime import collect_at_most, create_small_df
from hearthmark.schema import KEY, PRICE

NEAR_CONSTANT_PCT = 95
CROSSTAB_COLUMN_LIMIT = 10_000

# Gives a quantile rank error of 1 in 4000 and a distinct-count standard error of 0.8%.
_QUANTILE_ACCURACY = 4000
_DISTINCT_SKETCH_BITS = 14


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split columns into (numeric, categorical) by data type."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [c for c in columns if c in numeric_cols], [
        c for c in columns if c not in numeric_cols
    ]


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (position, value) rows; the columns must have compatible types."""
    values_sql = array_sql(map(quoted, columns))
    return df.selectExpr(
        *map(quoted, id_cols), f"posexplode({values_sql}) AS (position, value)"
    )


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``position`` column from ``melt`` with a leading ``feature`` name column."""
    return df.select(name_at(columns, "position").alias("feature"), "*").drop(
        "position"
    )


def value_counts(homes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a frequency table (feature, value, homes), counting null as a distinct value."""
    counts_df = (
        melt(homes, columns)
        .groupBy("position", "value")
        .agg(F.count("*").alias("homes"))
    )
    return with_feature_names(counts_df, columns)


def column_overview(homes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's kind and data type, along with the table's row count."""
    numeric_cols, _ = split_columns_by_type(homes, columns)
    dtypes = dict(homes.dtypes)
    row_count = homes.count()
    return create_small_df(
        homes.sparkSession,
        [
            (c, "number" if c in numeric_cols else "category", dtypes[c], row_count)
            for c in columns
        ],
        "feature string, kind string, type string, homes bigint",
    )


def count_duplicates(homes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count duplicates beyond the first occurrence: by full row, without id, and by features only.

    The features are shuffled as a SHA-256 digest of an unambiguous encoding, not as columns.
    """
    arrays_sql = ", ".join(
        array_sql(map(quoted, cols))
        for cols in split_columns_by_type(homes, features)
        if cols
    )
    digests_df = homes.selectExpr(
        KEY, PRICE, f"unhex(sha2(to_json(struct({arrays_sql})), 256)) AS digest"
    )
    dedup_keys = {
        "full_row": F.struct("digest", PRICE, KEY),
        "without_id": F.struct("digest", PRICE),
        "features_only": F.col("digest"),
    }
    counts = [
        (F.count("*") - F.count_distinct(key)).alias(scope)
        for scope, key in dedup_keys.items()
    ]
    return digests_df.agg(*counts).unpivot([], list(dedup_keys), "scope", "duplicates")


def compute_dominant_values(*counts_dfs: DataFrame) -> DataFrame:
    """Compute each feature's most frequent value and its percentage from frequency tables.

    Ties resolve to null first, then to the lexicographically smallest string.
    """
    string_dfs = [
        df.selectExpr("feature", "string(value) AS value", "homes") for df in counts_dfs
    ]
    variability = (
        F.when(F.col("distinct_values") == 1, "constant")
        .when(F.col("dominant_pct") >= NEAR_CONSTANT_PCT, "near_constant")
        .otherwise("varied")
    )
    return (
        reduce(DataFrame.union, string_dfs)
        .groupBy("feature")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min(F.struct(-F.col("homes"), "value"))["value"].alias("most_frequent"),
            (100 * F.max("homes") / F.sum("homes")).alias("dominant_pct"),
        )
        .withColumn("verdict", variability)
    )


def missing_values(homes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's nulls, split into structural (e.g. the home has no garage) and unknown."""
    numeric_cols, _ = split_columns_by_type(homes, columns)

    def null_counts_sql(name: str) -> str:
        rule = ABSENCE_RULE_BY_COLUMN.get(name)
        is_null = f"{quoted(name)} IS NULL"
        structural_count = (
            f"count_if({is_null} AND {rule.condition_sql()})" if rule else "0L"
        )
        kind = "number" if name in numeric_cols else "category"
        return f"struct('{kind}' AS kind, count_if({is_null}) AS nulls, {structural_count} AS structural)"

    totals_df = homes.selectExpr(
        "count(*) AS homes", f"{array_sql(map(null_counts_sql, columns))} AS c"
    )
    profile_df = totals_df.selectExpr(
        "homes", "posexplode(c) AS (position, c)"
    ).selectExpr(
        "position",
        "c.kind",
        "c.nulls AS missing_count",
        "c.structural AS structural_count",
        "c.nulls - c.structural AS unknown_count",
        "try_divide(100 * c.nulls, homes) AS missing_pct",
        "try_divide(100 * (c.nulls - c.structural), homes) AS unknown_pct",
    )
    return with_feature_names(profile_df, columns)


def profile_numeric_columns(counts_df: DataFrame) -> DataFrame:
    """Profile distinct values, nulls, zeros, and raw and log1p skewness from a frequency table."""
    value = F.col("value")
    log_value = F.when(value >= 0, F.log1p(value))
    means_df = counts_df.groupBy("feature").agg(
        weighted_mean(value).alias("mean"), weighted_mean(log_value).alias("log_mean")
    )
    # Safe to broadcast: the means have one row per feature.
    return (
        counts_df.join(F.broadcast(means_df), "feature")
        .groupBy("feature")
        .agg(
            F.count(value).alias("distinct_values"),
            F.min(value).alias("minimum"),
            count_where(value.isNull()).alias("missing_count"),
            (100 * count_where(value == 0) / F.sum("homes")).alias("zero_pct"),
            weighted_skewness(value, F.col("mean")).alias("skewness"),
            weighted_skewness(log_value, F.col("log_mean")).alias("log_skewness"),
        )
    )


def approx_profile_numeric_columns(
    homes: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    """Estimate quartiles and distinct counts of integer columns; only sketches are shuffled."""
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("value", _DISTINCT_SKETCH_BITS)
    )
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
    profile_df = (
        melt(homes, numeric_cols)
        .groupBy("position")
        .agg(
            F.count("value").alias("homes"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            distinct_count.alias("distinct_values"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("q1", "median", "q3"))
            ],
        )
    )
    return with_feature_names(profile_df, numeric_cols)


def crosstab(homes: DataFrame, row: str, column: str) -> DataFrame:
    """Cross-tabulate two categorical columns, including zero counts; null marks a marginal total."""
    non_null_df = homes.select(row, column).dropna()
    levels = collect_at_most(
        non_null_df.select(column).distinct(), CROSSTAB_COLUMN_LIMIT, "levels"
    )
    column_levels = F.expr(
        literal_sql([None, *(level for (level,) in levels)], "array<string>")
    )
    counts_df = non_null_df.cube(row, column).agg(F.count("*").alias("homes"))
    zero_cells_df = counts_df.filter(F.col(column).isNull()).select(
        row, F.explode(column_levels).alias(column), F.lit(0).alias("homes")
    )
    zero_total_df = homes.sparkSession.range(1).select(
        F.lit(None), F.lit(None), F.lit(0)
    )
    cells_df = counts_df.union(zero_cells_df).union(zero_total_df)
    return cells_df.groupBy(row, column).agg(F.sum("homes").alias("homes"))


def audit_scoring_input(
    training_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each column of ``scoring_df``, count the nulls and the levels unseen in ``training_df``."""
    _, categorical_cols = split_columns_by_type(scoring_df, columns)
    levels_df = value_counts(scoring_df, categorical_cols).filter(
        F.col("value").isNotNull()
    )
    unseen_df = (
        levels_df.join(
            value_counts(training_df, categorical_cols),
            ["feature", "value"],
            "left_anti",
        )
        .groupBy("feature")
        .agg(F.count("*").alias("unseen_levels"), F.sum("homes").alias("unseen_count"))
    )
    missing_df = missing_values(scoring_df, columns).select("feature", "missing_count")
    return missing_df.join(unseen_df, "feature", "left").fillna(0)
