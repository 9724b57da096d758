"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

1. Every text is sketched, and exact duplicates are linked to one representative.
2. Representatives that match on a full band of registers share an LSH bucket.
3. Each is compared with one pivot, the most central document in its buckets. This resolves most
   clusters, regardless of size, with one comparison per document.
4. Buckets that still span several clusters are resolved exactly, in ``open_buckets``.

Each comparison estimates similarity from the two sketches by likelihood and, unless that rules out
a match, verifies it on the full shingle sets. There are no false positives. A true match is missed
only if the two texts share no band, which happens with probability at most ``miss_rate``.

Texts that are null or have no words match nothing, long texts are not truncated, and the similarity
threshold is inclusive. Rows that share an id are treated as one document with the links of all
those rows. Rows with a null id are dropped, other columns are ignored regardless of name, and empty
input produces an empty result.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.batches import rebatch_by_text_size
from hearthmark.llm.components import connected_components
from hearthmark.llm.documents import (
    select_id_and_text,
    with_join_hint,
    configure_arrow_batch_size,
    exclude_ids,
)
from hearthmark.llm.open_buckets import link_unresolved_buckets, register_matrix
from hearthmark.llm.setsketch import JointEstimate, SetSketch
from hearthmark.llm.shingles import ShingleSimilarity
from hearthmark.llm.skew import salted_join, with_group_aggregates
from hearthmark.runtime import checkpoint_dataframe, spread
from hearthmark.sources.folders import ScratchSpace


def near_duplicate_groups(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    sketch: SetSketch = SetSketch(),
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the cluster's smallest id) and kept per row."""
    configure_arrow_batch_size(docs_df.sparkSession)
    texts_df = select_id_and_text(docs_df, id_col, text_col)
    with ScratchSpace(docs_df.sparkSession) as scratch:
        sketches_df = scratch.save(_compute_sketches(texts_df, resemblance, sketch))
        exact_duplicates_df = scratch.save(_find_exact_duplicates(sketches_df))
        representatives_df = sketches_df.filter("n_shingles > 0").join(
            with_join_hint(exact_duplicates_df), ["doc_id", "digest"], "left_anti"
        )
        band_width = sketch.band_width(resemblance.threshold, miss_rate)
        members_df = scratch.save(
            _assign_lsh_buckets(
                representatives_df, sketch.size // band_width, band_width
            )
        )
        centrality_df = scratch.save(
            members_df.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
        )
        candidates_df = scratch.save(
            _join_texts(representatives_df, texts_df, centrality_df.select("doc_id"))
        )
        members_df = scratch.save(_assign_pivots(members_df, centrality_df))

        pivot_links_df = _link_to_pivots(members_df, candidates_df, resemblance)
        components_df = connected_components(
            pivot_links_df.union(exact_duplicates_df.select("doc_id", "original")),
            scratch,
        )
        bucket_links_df = link_unresolved_buckets(
            members_df, components_df, candidates_df, resemblance, scratch
        )
        components_df = connected_components(
            components_df.union(bucket_links_df), scratch
        )

        component_id = F.coalesce("root", "doc_id")
        return checkpoint_dataframe(
            sketches_df.join(
                components_df, F.col("doc_id") == F.col("node"), "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (F.col("doc_id") == component_id).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    resemblance: ShingleSimilarity = ShingleSimilarity(),
) -> DataFrame:
    """Return the rows of ``docs_df`` that have the smallest id in their near-duplicate cluster."""
    groups_df = near_duplicate_groups(docs_df, id_col, text_col, resemblance)
    return exclude_ids(docs_df, id_col, groups_df.filter("NOT kept"))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _compute_sketches(
    texts_df: DataFrame, resemblance: ShingleSimilarity, sketch: SetSketch
) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = list(resemblance.hashed_shingles(batch["text"]))
            yield (
                batch.select(["doc_id", "digest"])
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "registers",
                    pa.array(
                        sketch.of(shingles).tobytes() for shingles in shingle_sets
                    ),
                )
            )

    return (
        spread(texts_df, "doc_id")
        .withColumn("digest", _text_digest())
        .mapInArrow(
            sketch_partition,
            "doc_id bigint, digest binary, n_shingles bigint, registers binary",
        )
    )


def _find_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Return (digest, doc_id, original) for each text with words that a smaller id also has."""
    digests_df = sketches_df.filter("n_shingles > 0").select("digest", "doc_id")
    id_bounds = F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    duplicates_df = with_group_aggregates(
        digests_df, "digest", *id_bounds, having="original < last"
    )
    return duplicates_df.filter("doc_id != original").drop("last")


def _assign_lsh_buckets(
    representatives_df: DataFrame, n_bands: int, band_width: int
) -> DataFrame:
    """Return (bucket, doc_id, size) for the LSH buckets that contain more than one text."""
    band_hashes = [
        f"xxhash64({band}, substring(registers, {band * band_width + 1}, {band_width}))"
        for band in range(n_bands)
    ]
    banded_df = representatives_df.selectExpr(
        f"explode(array({', '.join(band_hashes)})) AS bucket", "doc_id"
    )
    return with_group_aggregates(
        banded_df, "bucket", F.count("*").alias("size"), having="size > 1"
    )


def _join_texts(
    representatives_df: DataFrame, texts_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    """Return (doc_id, n_shingles, registers, text) for the given ids."""
    hinted_ids_df = with_join_hint(ids_df)
    candidate_texts_df = texts_df.join(hinted_ids_df, "doc_id", "left_semi").withColumn(
        "digest", _text_digest()
    )
    candidate_sketches_df = representatives_df.join(
        hinted_ids_df, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "digest"])
    return candidate_sketches_df.join(candidate_texts_df, ["doc_id", "digest"]).drop(
        "digest"
    )


def _assign_pivots(members_df: DataFrame, centrality_df: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, pivot), where the pivot is the bucket's most central member.

    A document's centrality is the total size of the buckets it belongs to.
    """
    pivot_agg = F.max(F.struct("centrality", "doc_id")).alias("pivot")
    with_pivot_df = with_group_aggregates(
        members_df.join(centrality_df, "doc_id"), "bucket", pivot_agg
    )
    return with_pivot_df.select("bucket", "doc_id", "pivot")


def _link_to_pivots(
    members_df: DataFrame, candidates_df: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Return (doc_id, pivot_doc_id) for each document that matches its most central pivot."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            estimate = JointEstimate(
                register_matrix(batch["registers"]),
                batch["n_shingles"].to_numpy(),
                register_matrix(batch["pivot_registers"]),
                batch["pivot_n_shingles"].to_numpy(),
            )
            candidate_pairs = batch.filter(estimate.may_reach(resemblance.threshold))
            text_pairs = zip(
                candidate_pairs["text"].to_pylist(),
                candidate_pairs["pivot_text"].to_pylist(),
            )
            is_match = [
                resemblance.holds(*map(resemblance.shingles, pair))
                for pair in text_pairs
            ]
            yield candidate_pairs.select(["doc_id", "pivot_doc_id"]).filter(
                pa.array(is_match, pa.bool_())
            )

    pivots_df = candidates_df.toDF(*(f"pivot_{name}" for name in candidates_df.columns))
    pairs_df = (
        members_df.groupBy("doc_id")
        .agg(F.max("pivot")["doc_id"].alias("pivot_doc_id"))
        .filter("doc_id != pivot_doc_id")
    )
    return (
        salted_join(pairs_df, pivots_df, "pivot_doc_id", by="doc_id")
        .join(candidates_df, "doc_id")
        .mapInArrow(verify_pairs, "doc_id bigint, pivot_doc_id bigint")
    )
