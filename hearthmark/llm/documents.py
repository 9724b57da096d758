"""Shared helpers for corpus DataFrames, which have an integer id column and a text column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def text_or_empty(docs_df: DataFrame, text_col: str) -> Column:
    """Return the text column as a string, with nulls replaced by the empty string."""
    return F.coalesce(docs_df[text_col].cast("string"), F.lit(""))


def select_id_and_text(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select (doc_id, text) from the rows with a non-null id."""
    return docs_df.filter(docs_df[id_col].isNotNull()).select(
        docs_df[id_col].cast("long").alias("doc_id"),
        text_or_empty(docs_df, text_col).alias("text"),
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    The default allows 64 MB per batch, and an executor keeps several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it to be shuffled.

    The decision is based on a row count, so ``df`` should be materialized and have narrow rows.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def exclude_ids(docs_df: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose id is null or matches a doc_id in the materialized ``ids_df``."""
    excluded_df = with_join_hint(ids_df.select("doc_id"))
    non_null_df = docs_df.filter(docs_df[id_col].isNotNull())
    return non_null_df.join(
        excluded_df, non_null_df[id_col] == excluded_df["doc_id"], "left_anti"
    )
