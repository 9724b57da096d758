"""DataFrames with one serialised block of homes per row, for iterative training algorithms.

A block is a dictionary of equal-length arrays stored as a single binary value. Serialising homes
once avoids converting eighty columns row by row on every later pass.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.runtime import cores
from hearthmark.schema import KEY

Block = dict[str, np.ndarray]

_ROWS_PER_PARTITION = 1_000_000
_BYTES_PER_SUM = 32 * 2**20


def pack(arrays) -> bytes:
    return pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)


def unpack(payload: bytes):
    return pickle.loads(payload)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (label, indices) pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def build_fold_blocks(
    homes: DataFrame,
    home_count: int,
    folds: Sequence[int],
    encode: Callable[[int, pa.Table], Block],
    shard_rows: int,
) -> DataFrame:
    """Hash-partition homes into at least two shards and encode each shard for every fold's model.

    Returns (fold, shard, block) rows. A shard's contents and order depend only on the ids, so
    blocks are recomputed deterministically after an executor is lost.
    """
    num_shards = _shard_count(home_count, shard_rows)

    def encode_shard(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(KEY).combine_chunks()
        return pa.table(
            {
                "fold": pa.array(folds, pa.int32()),
                "shard": pa.repeat(table["shard"][0], len(folds)),
                "block": pa.array(
                    [pack(encode(fold, sorted_table)) for fold in folds], pa.binary()
                ),
            }
        )

    get_num_partitions = partial(_partition_count, homes, shard_rows)
    return (
        homes.withColumn(
            "shard", F.pmod(F.xxhash64(KEY), F.lit(num_shards)).cast("int")
        )
        .repartitionById(get_num_partitions(num_shards), "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, "fold int, shard int, block binary")
        .repartitionById(
            get_num_partitions(num_shards * len(folds)),
            F.expr(f"shard * {len(folds)} + fold"),
        )
    )


def repartition_by_fold(
    blocks: DataFrame, home_count: int, folds: list[int], shard_rows: int
) -> DataFrame:
    """Filter ``build_fold_blocks`` output to ``folds`` and repartition it evenly.

    Each partition holds as few folds as possible. A task emits one partial sum per fold in its
    partition, so this keeps the output of each pass small.
    """
    num_shards = _shard_count(home_count, shard_rows)
    num_blocks = num_shards * len(folds)
    num_partitions = _partition_count(blocks, shard_rows, num_blocks)
    block_index = (
        F.array_position(F.lit(folds), F.col("fold")) - 1
    ) * num_shards + F.col("shard")
    filtered_df = blocks.where(F.col("fold").isin(folds))
    return filtered_df.repartitionById(
        num_partitions, F.floor(block_index * num_partitions / num_blocks).cast("int")
    )


def _shard_count(home_count: int, shard_rows: int) -> int:
    return max(2, math.ceil(home_count / shard_rows))


def _partition_count(frame: DataFrame, shard_rows: int, blocks: int) -> int:
    required_partitions = math.ceil(blocks * shard_rows / _ROWS_PER_PARTITION)
    return min(blocks, max(cores(frame.sparkSession), required_partitions))


def map_records(
    frame: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition of a DataFrame with a small number of large rows.

    ``func`` receives and yields rows as dictionaries.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers run garbage collection after every task. Scanning the loaded modules would
        # take longer than a short task, so freeze them once to exclude them from collection.
        if not gc.get_freeze_count():
            gc.freeze()
        records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return (
            pa.RecordBatch.from_pylist([result], arrow_schema)
            for result in func(records)
        )

    return frame.mapInArrow(process_partition, spark_schema)


def sum_by_fold(
    partial_sums: DataFrame, partitions: int, array_bytes: int
) -> dict[int, np.ndarray]:
    """Sum (fold, total) rows by fold, given one serialised array per fold and partition.

    Runs a tree aggregation on the executors until the result is small enough to collect, so the
    input size of each task is bounded regardless of the number of partitions.
    """

    def sum_group(table: pa.Table) -> pa.Table:
        total = sum(
            unpack(payload.as_py()) for payload in table.sort_by("source")["total"]
        )
        return pa.table(
            {
                "fold": table["fold"][:1],
                "source": table["group"][:1],
                "total": [pack(total)],
            }
        )

    fan_in = max(2, _BYTES_PER_SUM // array_bytes)
    if partitions > fan_in:
        partial_sums = partial_sums.withColumn(
            "source", F.spark_partition_id().cast("bigint")
        )
    while partitions > fan_in:
        grouped = partial_sums.withColumn(
            "group", F.expr(f"source DIV {fan_in}")
        ).groupBy("fold", "group")
        partial_sums = grouped.applyInArrow(
            sum_group, "fold int, source bigint, total binary"
        )
        partitions = math.ceil(partitions / fan_in)
    totals = {}
    for row in partial_sums.toArrow().to_pylist():
        totals[row["fold"]] = totals.get(row["fold"], 0) + unpack(row["total"])
    return totals
