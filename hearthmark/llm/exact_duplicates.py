"""Exact deduplication with skew-safe salted aggregation, using only DataFrame operations.

Equal texts are aggregated within each input partition, then within each salted digest group, and
finally across salts. Every stage groups by the full text as well as its digest, so a hash collision
never merges different texts. A group of any size reaches the final stage as one row per salt.

An initial scan finds candidate rows, whose hash occurs more than once. Only their texts are
shuffled; the other rows cannot be duplicates and go through the stages without their text.

Texts of any length are equal if they are identical after lowercasing A to Z; null is treated as an
empty string. Rows with a null id are dropped, other columns are ignored regardless of name, and
empty input produces an empty result.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.documents import (
    select_id_and_text,
    with_join_hint,
    text_or_empty,
    exclude_ids,
)
from hearthmark.llm.skew import with_group_aggregates
from hearthmark.runtime import checkpoint_dataframe
from hearthmark.sources.folders import ScratchSpace

_TEXT_KEY = ["text_sha256", "content"]


def exact_duplicate_groups(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int | None = None,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row.

    The largest id in each group of equal texts is kept. Duplicate rows are each counted and
    reported. ``salts`` is the number of tasks that a large group is split across, and defaults to
    the number of shuffle partitions.
    """
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    with ScratchSpace(docs_df.sparkSession) as scratch:
        candidate_ids_df = scratch.save(_find_candidate_ids(texts_df, scratch))
        salted_df = scratch.save(
            texts_df.join(
                with_join_hint(candidate_ids_df.withColumn("suspect", F.lit(True))),
                "doc_id",
                "left",
            )
            .withColumn("text", _lower_ascii(F.col("text")))
            .select(
                "doc_id",
                F.sha2("text", 256).alias("text_sha256"),
                F.when(F.col("suspect"), F.col("text")).otherwise("").alias("content"),
                _partition_salt(docs_df, salts),
            )
        )
        groups_df = _aggregate_by_text(salted_df.withColumn("winner", F.col("doc_id")))
        salted_groups_df = groups_df.withColumn("salt", F.explode("salts")).drop(
            "salts"
        )
        return checkpoint_dataframe(
            salted_df.join(salted_groups_df, [*_TEXT_KEY, "salt"]).select(
                "doc_id",
                F.col("winner").alias("keep_id"),
                "group_size",
                (F.col("doc_id") == F.col("winner")).alias("kept"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int | None = None,
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties break arbitrarily."""
    with ScratchSpace(docs_df.sparkSession) as scratch:
        candidate_ids_df = checkpoint_dataframe(
            _find_candidate_ids(select_id_and_text(docs_df, id_col, text_col), scratch)
        )
    normalized_text = _lower_ascii(text_or_empty(docs_df, text_col))
    salted_df = docs_df.join(
        with_join_hint(candidate_ids_df),
        docs_df[id_col] == candidate_ids_df["doc_id"],
        "left_semi",
    ).select(
        docs_df[id_col].alias("doc_id"),
        F.sha2(normalized_text, 256).alias("text_sha256"),
        normalized_text.alias("content"),
        _partition_salt(docs_df, salts),
        F.struct("*").alias("winner"),
    )
    return exclude_ids(docs_df, id_col, candidate_ids_df).union(
        _aggregate_by_text(salted_df).select("winner.*")
    )


def _aggregate_by_text(salted_df: DataFrame) -> DataFrame:
    """Return the ``winner`` of the largest doc_id, the group_size and the salts per distinct text.

    All rows in a partition share one salt, so Spark's partial aggregation before the first shuffle
    acts as the map-side combine: it leaves one row per text and partition.
    """
    winner_agg = F.max_by("winner", "doc_id").alias("winner")
    per_salt_df = salted_df.groupBy(*_TEXT_KEY, "salt").agg(
        winner_agg, F.max("doc_id").alias("doc_id"), F.count("*").alias("group_size")
    )
    return per_salt_df.groupBy(*_TEXT_KEY).agg(
        winner_agg,
        F.sum("group_size").alias("group_size"),
        F.collect_list("salt").alias("salts"),
    )


def _find_candidate_ids(texts_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ids of rows whose text hash occurs more than once."""
    hashes_df = scratch.save(
        texts_df.select("doc_id", F.xxhash64(_lower_ascii(F.col("text"))).alias("hash"))
    )
    duplicate_hashes_df = with_group_aggregates(
        hashes_df, "hash", F.count("*").alias("copies"), having="copies > 1"
    )
    return duplicate_hashes_df.select("doc_id").distinct()


def _lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _partition_salt(docs_df: DataFrame, salts: int | None) -> Column:
    salts = salts or int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (F.spark_partition_id() % salts).alias("salt")
