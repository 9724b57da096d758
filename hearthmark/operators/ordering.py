"""Exact ranks, quantiles and top-N queries that never sort a whole group in one task.

Ranks and quantiles use the same approach: partition the sort order into buckets, count the rows in
each bucket, and add each bucket's offset to the cumulative count within it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.runtime import checkpoint_dataframe, persisted

_BUCKETS_PER_LOG_UNIT = 32
_HASH_BUCKET_BITS = 12
_MAX_BROADCAST_OFFSETS = 1_000_000


def rank_summary(summary_df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based rank, ``place``, to a summary with one row per feature, model or candidate."""
    return summary_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("place", row_number).filter(F.col("place") <= limit)


def latest_per_key(
    frame: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row with the highest ``version_cols``."""
    return top_per_group(
        frame, key_cols, [F.desc(name) for name in version_cols], 1
    ).drop("place")


def rank_rows(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based rank, ``place``, within each group. Scales to groups of any size.

    ``order`` must end in a unique column so that range partitioning can split runs of equal values.
    Range bounds are resampled on every evaluation, so the buckets are checkpointed.
    """
    bucketed_df = frame.repartitionByRange(*group, *order).withColumn(
        "_bucket", F.spark_partition_id()
    )
    return _rank_in_buckets(checkpoint_dataframe(bucketed_df), group, order)


@contextmanager
def sorted_with_places(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> Iterator[DataFrame]:
    """Rank like ``rank_rows`` using a single sort; the rows stay sorted until the context exits."""
    sorted_df = frame.orderBy(*group, *order).withColumns(
        {"_bucket": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    bucket_keys = [*group, "_bucket"]
    cumulative_window = Window.partitionBy(*group).orderBy("_bucket")
    with persisted(sorted_df):
        offsets_df = (
            sorted_df.groupBy(*bucket_keys)
            .agg(F.count("*").alias("rows"), F.max("_row").alias("last"))
            .select(
                *bucket_keys,
                (F.sum("rows").over(cumulative_window) - F.col("last")).alias(
                    "_offset"
                ),
            )
        )
        # Only a broadcast join preserves row order; any other join requires another sort.
        can_broadcast = offsets_df.count() <= _MAX_BROADCAST_OFFSETS
        joined_df = sorted_df.join(
            F.broadcast(offsets_df) if can_broadcast else offsets_df, bucket_keys
        )
        ranked_df = joined_df.selectExpr(*frame.columns, "_row + _offset AS place")
        yield ranked_df if can_broadcast else ranked_df.orderBy(*group, "place")


def rank_randomly(
    frame: DataFrame, group: Sequence[str], key: str, *salt: Column
) -> DataFrame:
    """Add a 1-based pseudorandom rank, ``place``, per group, determined only by key and salt."""
    hashed_df = frame.withColumn("_draw", F.xxhash64(*salt, key))
    bucketed_df = hashed_df.withColumn(
        "_bucket", F.shiftright("_draw", 64 - _HASH_BUCKET_BITS)
    )
    return _rank_in_buckets(bucketed_df, group, ["_draw", key]).drop("_draw")


def _rank_in_buckets(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    bucket_keys = [*group, "_bucket"]
    cumulative_window = Window.partitionBy(*group).orderBy("_bucket")
    offsets_df = (
        frame.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*order)
    )
    # Without the hint, Spark's size estimates may make it broadcast the ranked rows, not the offsets.
    return (
        frame.withColumn("place", rank_in_bucket)
        .join(offsets_df.hint("shuffle_hash"), bucket_keys)
        .withColumn("place", F.col("_offset") + F.col("place"))
        .drop("_bucket", "_offset")
    )


def with_cumulative_counts(counts_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add per-group cumulative counts to a frequency table (group, value, homes).

    Adds ``below`` (homes with a smaller value) and the group's ``total`` (non-null count),
    ``kinds`` (distinct count) and ``least`` (minimum). Null values are kept but not counted.
    """
    bucket_keys = [*group, "_bucket"]
    signed_log = "sign(value) * log1p(abs(double(value)))"
    bucketed_df = counts_df.selectExpr(
        "*",
        f"coalesce(floor({signed_log} * {_BUCKETS_PER_LOG_UNIT}), 0) AS _bucket",
        "nvl2(value, homes, 0) AS _homes",
    )
    bucket_stats_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.expr("sum(_homes) AS n"),
        F.expr("count(value) AS kinds"),
        F.expr("min(value) AS low"),
    )
    cumulative_window = f"{_partition_sql(group)} ORDER BY _bucket"
    group_window = (
        f"{cumulative_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    offsets_df = bucket_stats_df.selectExpr(
        *bucket_keys,
        f"sum(n) OVER ({cumulative_window}) - n AS _offset",
        f"sum(n) OVER ({group_window}) AS total",
        f"sum(kinds) OVER ({group_window}) AS kinds",
        f"min(low) OVER ({group_window}) AS least",
    )
    bucket_cumsum = f"sum(_homes) OVER ({_partition_sql(bucket_keys)} ORDER BY value ROWS UNBOUNDED PRECEDING)"
    # Spark underestimates a melted table's size and would broadcast the values, not the offsets.
    return bucketed_df.join(offsets_df.hint("shuffle_hash"), bucket_keys).selectExpr(
        *counts_df.columns,
        f"_offset + {bucket_cumsum} - _homes AS below",
        "total",
        "kinds",
        "least",
    )


def exact_quantile(probability: float, transform: str = "double") -> Column:
    """Aggregate ``with_cumulative_counts`` output into an exact, linearly interpolated quantile.

    ``transform`` names a monotonically increasing SQL function to apply before interpolating.
    """
    position = f"(total - 1) * {probability}D"
    low, high = (
        f"{transform}(max(if(below <= {round_fn}({position}), value, NULL)))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{low} + ({high} - {low}) * max({position} % 1)")


def _partition_sql(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""
