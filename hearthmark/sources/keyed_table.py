"""A Parquet table that supports upserts and keeps the latest row per key."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthmark.operators.ordering import latest_per_key
from hearthmark.runtime import create_small_df
from hearthmark.sources.folders import Folder

_MANIFEST_FILE = "live.json"


class _BucketSegment(NamedTuple):
    """A folder of rows for one bucket, with the number of upserts it covers."""

    path: str
    upserts: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append their rows; reads pick the highest version per key.

    Upserts are idempotent and order-independent, so an interrupted job can simply replay its rows.
    Rows are bucketed by key, and each commit has a manifest of every bucket's live segments. Once
    a bucket has ``fan_in`` segments covering the same number of upserts, only those segments are
    compacted. Each row is therefore rewritten only a logarithmic number of times.
    """

    folder: Folder
    schema: str
    key: Sequence[str]
    version: Sequence[str]
    buckets: int = 8
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written."""
        return latest_per_key(
            self._scan(chain(*self._live().values())), self.key, self.version
        )

    def upsert(self, df: DataFrame) -> None:
        manifest = self._live()
        with self.folder.new_edition() as version_dir:
            change_paths = self._write(
                version_dir, "changes", df.to(StructType.fromDDL(self.schema))
            )
            for bucket, path in change_paths.items():
                manifest[bucket].append(_BucketSegment(path, 1))
            to_compact = {
                bucket: segments
                for bucket in change_paths
                if (segments := self._pop_due(manifest[bucket]))
            }
            if to_compact:
                compacted_paths = self._write(
                    version_dir, "merged", self._scan(chain(*to_compact.values()))
                )
                for bucket, path in compacted_paths.items():
                    manifest[bucket].append(
                        _BucketSegment(
                            path, sum(segment.upserts for segment in to_compact[bucket])
                        )
                    )
            version_dir.write_text(_MANIFEST_FILE, json.dumps(manifest))

    def _live(self) -> defaultdict[str, list[_BucketSegment]]:
        """Load each bucket's live segments, oldest first, from the latest manifest."""
        latest_dir = next(self.folder.editions(), None)
        manifest = (
            json.loads((latest_dir / _MANIFEST_FILE).read_text()) if latest_dir else {}
        )
        segments = {
            bucket: [_BucketSegment(*entry) for entry in entries]
            for bucket, entries in manifest.items()
        }
        return defaultdict(list, segments)

    def _pop_due(self, segments: list[_BucketSegment]) -> list[_BucketSegment]:
        """Pop the segments due for compaction, following the carries of a base-``fan_in`` counter."""
        total_upserts = sum(segment.upserts for segment in segments)
        target_upserts = 1
        to_compact = []
        while total_upserts % (target_upserts * self.fan_in) == 0:
            target_upserts *= self.fan_in
        while segments and segments[-1].upserts < target_upserts:
            to_compact.append(segments.pop())
        return to_compact

    def _write(self, version_dir: Folder, name: str, df: DataFrame) -> dict[str, str]:
        """Write the latest row per key and return each bucket's path relative to the table root."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))
        latest_df = latest_per_key(df, self.key, self.version).withColumn(
            "bucket", bucket
        )
        target = version_dir / name
        latest_df.write.partitionBy("bucket").parquet(target.path)
        partitions = [
            child for child in target.children() if child.startswith("bucket=")
        ]
        return {
            partition: (target / partition).path.removeprefix(f"{self.folder.path}/")
            for partition in partitions
        }

    def _scan(self, segments: Iterable[_BucketSegment]) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / segment.path).path for segment in segments]
        if not paths:
            return create_small_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)
