"""Versioned output folders on any file system that Spark can write to.

A job writes its files to a numbered version (an edition), ``<folder>/run-000001``, and adds a
completion marker last. Readers use the latest complete version. A rerun therefore replaces the
output atomically, a failed run leaves the previous output in place, and earlier versions are
never deleted.
"""

import csv
import io
import itertools
import logging
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from hearthmark.runtime import (
    DataError,
    collect_at_most,
    make_temp_path,
    create_small_df,
)

log = logging.getLogger(__name__)

MAX_SUMMARY_ROWS = 500_000

# The null token never occurs in the data, so only an unquoted empty field is read as null
# and "" stays an empty string.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0null", "multiLine": True}

_MAX_LOGGED_ROWS = 20
_VERSION_DIR_PATTERN = re.compile(r"run-(\d+)")
_COMPLETE = "_COMPLETE"


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def for_output(
        cls, spark: SparkSession, output_dir: str | None, name: str
    ) -> "Folder":
        """Return the folder ``name`` under ``output_dir``, or under a new shared temp directory."""
        if not re.fullmatch(r"[^\W_][\w.\- ]*", name):
            raise ValueError(f"{name!r} cannot name a folder.")
        return cls(spark, output_dir or make_temp_path(spark, "output")) / name

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same folder on every node."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def children(self) -> list[str]:
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return [status.getPath().getName() for status in file_system.listStatus(path)]

    def read_text(self) -> str:
        """Return the contents of the file at this path. Intended for small files only."""
        file_system, path = self._hadoop()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        file_system, path = (self / name)._hadoop()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def editions(self) -> Iterator["Folder"]:
        """Yield the complete versions, latest first."""
        for version in sorted(self._edition_numbers(), reverse=True):
            if (self._edition(version) / _COMPLETE).exists():
                yield self._edition(version)

    def latest(self) -> "Folder":
        version_dir = next(self.editions(), None)
        if version_dir is None:
            raise DataError(f"{self.path} holds no complete result.")
        return version_dir

    @contextmanager
    def new_edition(self) -> Iterator["Folder"]:
        """Yield a new version folder to write to, and mark it complete if the block succeeds."""
        version_dir = self._edition(max(self._edition_numbers(), default=0) + 1)
        # Creating this file fails if a concurrent run has claimed the same version number.
        version_dir.write_text("_STARTED", "")
        yield version_dir
        version_dir.write_text(_COMPLETE, "")

    def write_parquet(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        path = (self / name).path
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        *partition_by: str,
        sep: str = ";",
        gzip: bool = False,
    ) -> None:
        """Write CSV files with a header and untrimmed strings. File names follow the row order."""
        df.write.partitionBy(*partition_by).csv(
            (self / name).path,
            sep=sep,
            compression="gzip" if gzip else None,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_summary(
        self, name: str, summary_df: DataFrame, *order_by: Column | str
    ) -> DataFrame:
        """Write a summary (one row per fold, feature or model) as one CSV, log it and return it."""
        if order_by:
            summary_df = summary_df.orderBy(*order_by)
        rows = collect_at_most(
            summary_df, MAX_SUMMARY_ROWS, f"rows in the summary {name}"
        )
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", lineterminator="\n").writerows(
            [summary_df.columns, *rows]
        )
        self.write_text(f"{name}.csv", buffer.getvalue())
        log.info(
            "%s:\n%s",
            name,
            "\n".join(buffer.getvalue().splitlines()[: _MAX_LOGGED_ROWS + 1]),
        )
        return create_small_df(self.spark, rows, summary_df.schema)

    def _edition_numbers(self) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_DIR_PATTERN.fullmatch, self.children())
            if match
        ]

    def _edition(self, version: int) -> "Folder":
        return self / f"run-{version:06d}"

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def publish(
    spark: SparkSession, output_dir: str | None, name: str
) -> AbstractContextManager[Folder]:
    """Return a context manager for writing a new version of ``name`` under ``output_dir``."""
    return Folder.for_output(spark, output_dir, name).new_edition()


def read_csv(
    spark: SparkSession, paths: str | list[str], schema, sep: str = ";"
) -> DataFrame:
    """Read files written by ``Folder.write_csv``, failing on any field that violates the schema."""
    return spark.read.csv(paths, schema, sep, mode="FAILFAST", **CSV_OPTIONS)


class ScratchSpace:
    """Stores a job's intermediate tables in a new shared folder that is deleted on exit.

    Saved tables survive executor loss and truncate lineage. DataFrames returned by the job must
    not depend on them.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, make_temp_path(spark, "scratch"))
        self._numbers = itertools.count()

    def new_path(self) -> str:
        return (self._folder / str(next(self._numbers))).path

    def save(self, df: DataFrame) -> DataFrame:
        return self._folder.write_parquet(str(next(self._numbers)), df)

    def close(self) -> None:
        self._remove(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    @staticmethod
    def _remove(folder: Folder) -> None:
        file_system, path = folder._hadoop()
        file_system.delete(path, True)


class RollingCheckpoint(ScratchSpace):
    """Truncates the lineage of an iterative job, retaining only the latest checkpoint."""

    def save(self, df: DataFrame) -> DataFrame:
        checkpoint_id = next(self._numbers)
        checkpoint_df = self._folder.write_parquet(str(checkpoint_id), df)
        self._remove(self._folder / str(checkpoint_id - 1))
        return checkpoint_df
