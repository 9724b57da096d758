"""Joins and sampling that keep partitions balanced under key skew.

Each key's rows are distributed over 64 salt buckets, and the other side is replicated to the salts
in use. Both sides are plain shuffles, so adaptive query execution can further split a large bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    having: str = "true",
    by: str = "doc_id",
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only the groups that satisfy ``having``."""
    salted_df = _add_salt(df, by)
    used_salts = f"explode(filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> bit_get(_salts, salt) = 1))"
    replicated_df = (
        salted_df.groupBy(key)
        .agg(*aggregates, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"))
        .filter(having)
        .withColumn("_salt", F.expr(used_salts))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt", "_salts")


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, by: str, how: str = "inner"
) -> DataFrame:
    """Many-to-one join on a skewed ``key``, salted on ``by``, which should vary within a key."""
    salted_df = _add_salt(skewed_df, by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def hash_sample(df: DataFrame, max_rows: int, *by: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by smallest hash. Only about twice that many are shuffled."""
    row_hash = F.xxhash64(*by)
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def _add_salt(df: DataFrame, by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(by), F.lit(_SALT_BUCKETS)).cast("int")
    )
