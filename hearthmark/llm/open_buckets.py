"""Find the near-duplicate edges that pivot comparisons miss: cross-component pairs in a bucket.

Bucket size is not capped. Members in the pivot's connected component do not need to be compared
with each other. Most other members are pruned by an exact bound: shingles unique to one unresolved
text cannot appear in an intersection, which limits the size of any match. The remaining members
are split into tiles of bounded size. Each task compares the sketches in one tile, verifies the
likely pairs and emits only edges that merge two components, so it emits fewer edges than members.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.batches import rebatch_by_text_size
from hearthmark.llm.setsketch import JointEstimate
from hearthmark.llm.shingles import ShingleSimilarity
from hearthmark.llm.skew import salted_join, with_group_aggregates
from hearthmark.sources.folders import ScratchSpace

# A tile is a pair of blocks. A member's weight is its shingle count plus a constant, which bounds
# the number of members per block.
BLOCK_WEIGHT = 100_000
_MEMBER_WEIGHT = 500


def link_unresolved_buckets(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    resemblance: ShingleSimilarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return id pairs that connect all similar members of a bucket across ``components``.

    Expected columns are (bucket, doc_id, pivot) for ``members``, (node, root) for ``components``
    and (doc_id, n_shingles, registers, text) for ``candidates``.
    """
    unresolved = scratch.save(
        _filter_unresolved_buckets(scratch.save(_with_components(members, components)))
    )
    texts = scratch.save(
        candidates.join(
            unresolved.select("doc_id").distinct(), "doc_id", "left_semi"
        ).withColumn("text_id", F.monotonically_increasing_id())
    )
    with_bounds = scratch.save(
        unresolved.join(_compute_size_bounds(texts, resemblance), "doc_id")
    )
    tiles = _build_comparison_tiles(scratch.save(_filter_by_size_bounds(with_bounds)))
    return (
        tiles.join(texts.select("text_id", "registers", "text"), "text_id")
        .groupBy("bucket", "first_block", "second_block")
        .applyInArrow(
            lambda tile: _compare_tile(tile, resemblance), "a bigint, b bigint"
        )
    )


def register_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's component and an ``inside`` flag, true if it is the pivot's component."""
    with_pivot_id = members.withColumn("pivot", F.col("pivot.doc_id"))
    return (
        salted_join(
            with_pivot_id,
            components.toDF("pivot", "pivot_root"),
            "pivot",
            "doc_id",
            "left",
        )
        .join(components.toDF("doc_id", "root"), "doc_id", "left")
        .selectExpr(
            "bucket",
            "doc_id",
            "coalesce(root, doc_id) AS component",
            "component = coalesce(pivot_root, pivot) AS inside",
        )
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with a member outside the pivot's component, deduplicated by membership."""
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            F.sum(F.xxhash64("doc_id").cast("decimal(20, 0)")).alias("membership"),
            F.min("doc_id").alias("first"),
            F.bool_and("inside").alias("settled"),
        )
        .filter("NOT settled")
        .groupBy("first", "membership")
        .agg(F.min("bucket").alias("bucket"))
    )
    return salted_join(
        members, unresolved_buckets.select("bucket"), "bucket", by="doc_id"
    )


def _compute_size_bounds(texts: DataFrame, resemblance: ShingleSimilarity) -> DataFrame:
    """Keep texts that share enough shingles to match, and add ``reach``, the maximum match size."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = list(resemblance.hashed_shingles(batch["text"]))
            text_ids = np.repeat(
                batch["text_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            shingles, first_indices, counts = np.unique(
                np.concatenate(shingle_sets).view(np.int64),
                return_index=True,
                return_counts=True,
            )
            yield pa.record_batch(
                [shingles, text_ids[first_indices], counts], ["shingle", "text_id", "n"]
            )

    unique_counts = (
        texts.select("text_id", "text")
        .mapInArrow(count_shingles, "shingle bigint, text_id bigint, n bigint")
        .groupBy("shingle")
        .agg(F.min("text_id").alias("text_id"), F.sum("n").alias("holders"))
        .filter("holders = 1")
        .groupBy("text_id")
        .agg(F.count("*").alias("private"))
    )
    percent = resemblance.percent
    return (
        texts.join(unique_counts, "text_id", "left")
        .withColumn("shared", F.expr("n_shingles - coalesce(private, 0)"))
        .filter(f"100 * shared >= {percent} * n_shingles")
        .selectExpr(
            "doc_id",
            "text_id",
            "n_shingles",
            f"{100 + percent} * shared DIV {percent} - n_shingles AS reach",
        )
    )


def _filter_by_size_bounds(members: DataFrame) -> DataFrame:
    """Drop members of the pivot's component whose size bounds rule out any match outside it."""
    with_bucket_bounds = with_group_aggregates(
        members,
        "bucket",
        F.expr("min(n_shingles) FILTER (WHERE NOT inside) AS smallest"),
        F.expr("max(reach) FILTER (WHERE NOT inside) AS furthest"),
    )
    size_filter = "NOT inside OR (reach >= smallest AND n_shingles <= furthest)"
    return with_bucket_bounds.filter(size_filter).select(members.columns)


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and pair every outer block with every block.

    Outer blocks hold the members outside the pivot's component and are numbered first.
    """

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.col("n_shingles") + _MEMBER_WEIGHT).otherwise(0)
        return F.least(F.ceil(F.sum(weight) / BLOCK_WEIGHT), F.count_if(condition))

    inside = F.col("inside")
    with_block_counts = with_group_aggregates(
        members,
        "bucket",
        count_blocks(~inside).alias("outer_blocks"),
        count_blocks(inside).alias("inner_blocks"),
        (F.min("component") < F.max("component")).alias("mixed"),
        having="mixed",
    )
    block_expr = """if(inside, outer_blocks + pmod(xxhash64(text_id), inner_blocks),
                  pmod(xxhash64(text_id), outer_blocks))"""
    partners_expr = "sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)"
    return (
        with_block_counts.withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(partners_expr)))
        .selectExpr(
            *members.columns,
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
            "block <= partner AS on_left",
            "block >= partner AS on_right",
        )
    )


def _compare_tile(tile: pa.Table, resemblance: ShingleSimilarity) -> pa.Table:
    """Compare each left member with right members of other components, best estimate first."""
    ids, sizes, max_match_sizes = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "reach")
    )
    components, pending = (
        tile[name].to_numpy().copy() for name in ("component", "on_right")
    )
    registers = register_matrix(tile["registers"])
    get_shingles = cache(lambda row: resemblance.shingles(tile["text"][row].as_py()))
    edges = []
    for left in np.flatnonzero(tile["on_left"].to_numpy()):
        pending[left] = False
        within_bounds = (sizes <= max_match_sizes[left]) & (
            max_match_sizes >= sizes[left]
        )
        candidates = np.flatnonzero(
            pending & within_bounds & (components != components[left])
        )
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[left], sizes[left], registers[candidates], sizes[candidates]
        )
        order = np.argsort(-estimate.similarity, kind="stable")
        for right in candidates[order][
            estimate.may_reach(resemblance.threshold)[order]
        ]:
            disconnected = components[left] != components[right]
            if disconnected and resemblance.holds(
                get_shingles(left), get_shingles(right)
            ):
                edges.append((ids[left], ids[right]))
                components[components == components[right]] = components[left]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
