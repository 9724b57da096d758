"""Batch and streaming readers that enforce the input tables' declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NumericType, StructType, TimestampNTZType

from hearthmark.runtime import DataError
from hearthmark.schema import TABLE_SCHEMAS
from hearthmark.sources.deliveries import read_homes_csv
from hearthmark.sources.folders import Folder

_HOME_TABLES = ("homes_sold", "homes_unpriced")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    strict: bool = False,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema.

    The Parquet reader would fill missing columns with nulls, so the stored schema is validated
    first. Undeclared columns raise an error if ``strict`` and are retained if
    ``keep_extra_columns``. Home tables may also be supplied as ``<name>.csv``, with the columns in
    their declared order.
    """
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    csv_source = Folder(spark, data_dir) / f"{name}.csv"
    if (
        name in _HOME_TABLES
        and csv_source.exists()
        and not Folder(spark, table_path(data_dir, name)).exists()
    ):
        return read_homes_csv(
            spark,
            csv_source.path,
            {f.name: f.dataType.simpleString() for f in expected_schema},
        )
    source_df = spark.read.parquet(table_path(data_dir, name))
    actual_types = {
        field.name: _normalise_type_name(field.dataType) for field in source_df.schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}"
        for field in expected_schema
        if actual_types.get(field.name) != _normalise_type_name(field.dataType)
    ]
    if strict:
        mismatches += [
            f"{column} is not declared"
            for column in actual_types
            if column not in expected_schema.names
        ]
    if mismatches:
        raise DataError(f"{name} does not match its schema: {', '.join(mismatches)}.")
    extra_fields = [
        field
        for field in source_df.schema
        if keep_extra_columns and field.name not in expected_schema.names
    ]
    return source_df.to(StructType([*expected_schema, *extra_fields]))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    read_table(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir)
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _normalise_type_name(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return (
        "timestamp" if isinstance(data_type, TimestampNTZType) else data_type.typeName()
    )
