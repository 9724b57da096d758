"""Spark runtime helpers for checkpointing, parallelism, broadcasts and bounded collects."""

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.schema import KEY

MAX_CONCURRENT_ACTIONS = 8


class DataError(ValueError):
    """Raised when input data violates a constraint that a job depends on."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="hearthmark-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/hearthmark/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the checkpoint directory so it survives executor loss."""
    spark = frame.sparkSession
    path = make_temp_path(spark, "checkpoint")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(frame: DataFrame, partition_col: str = KEY) -> DataFrame:
    """Repartition across all cores for costly per-row work, unless there are enough partitions."""
    target_partitions = cores(frame.sparkSession)
    if frame.isStreaming or 2 * frame.rdd.getNumPartitions() > target_partitions:
        return frame
    return frame.repartition(target_partitions, partition_col)


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a package object and its code via cloudpickle. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self):
        return pickle.loads, (bytes(self),)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, or raise ``DataError`` if there are more than ``limit``."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(
            f"More than {limit} {description}; that is too many to hold in memory."
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that using it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    if not records:
        return spark.range(0).select(
            [F.lit(None).cast(f.dataType).alias(f.name) for f in struct_type]
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
