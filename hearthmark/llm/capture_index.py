"""Build a capture index of WARC archives with an external merge sort.

Tasks scan the archives and write their captures as sorted runs of bounded length. The runs are
range-partitioned, and one task per range merges its run fragments with a loser tree. The sort key
is the URL key, timestamp, archive and offset, so a heavily captured URL can span several ranges.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.llm.documents import with_join_hint
from hearthmark.llm.warc import CAPTURE_SCHEMA, list_archives, scan_archives
from hearthmark.runtime import checkpoint_dataframe
from hearthmark.sources.folders import ScratchSpace

_SORT_KEY = ("url_key", "timestamp", "archive", "offset")
_RUN_SCHEMA = f"url_key string, timestamp string, archive string, {CAPTURE_SCHEMA}"
_WEB_URL = re.compile(
    r"(?P<scheme>https?)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)\.?(?P<port>:\d*)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def build_capture_index(
    spark: SparkSession, path: str, run_rows: int = 50_000, range_rows: int = 50_000
) -> DataFrame:
    """Return every capture in the archives under ``path``, numbered in global sort order.

    Each row has url_key, timestamp, archive and the ``Capture`` fields, plus its 0-based
    ``position`` in the index and its 1-based ``capture_number`` within its URL key. A task holds
    ``run_rows`` captures in memory while scanning, and about ``range_rows`` while merging.
    """
    with ScratchSpace(spark) as scratch:
        runs_df = scratch.save(_build_sorted_runs(spark, path, run_rows))
        partitioned_df = runs_df.repartitionByRange(
            max(math.ceil(runs_df.count() / range_rows), 1), *_SORT_KEY
        )
        merged_df = scratch.save(
            partitioned_df.mapInArrow(
                _merge_range, f"{_RUN_SCHEMA}, part bigint, line bigint, nth bigint"
            )
        )
        capture_offset_sql = "if(url_key <=> carried_key, carried_captures, 0)"
        return checkpoint_dataframe(
            merged_df.join(
                with_join_hint(scratch.save(_compute_range_offsets(merged_df))), "part"
            ).selectExpr(
                "earlier_lines + line AS position",
                f"nth + {capture_offset_sql} AS capture_number",
                *runs_df.columns,
            )
        )


def url_key(url: str) -> str:
    """Return a SURT-style key: the lowercased URL with its host reversed, so sites sort together.

    The scheme, user info, ``www`` prefix, default port, trailing slash and fragment are removed,
    and the query parameters are sorted.
    """
    parts = _WEB_URL.fullmatch(url.lower())
    if not parts:
        return url.lower()
    host = ",".join(reversed(parts["host"].split(".")))
    port = (
        ""
        if parts["port"] in (None, ":", _DEFAULT_PORTS[parts["scheme"]])
        else parts["port"]
    )
    path = (parts["path"] or "").rstrip("/") or "/"
    query = "&".join(sorted(filter(None, (parts["query"] or "").split("&"))))
    return f"{host}{port}){path}{'?' if query else ''}{query}"


def merge_runs[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each item."""
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    n_runs = len(runs)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _build_sorted_runs(spark: SparkSession, path: str, run_rows: int) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA))
    sort_key = itemgetter(*map(arrow_schema.names.index, _SORT_KEY))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (url_key(capture.url), re.sub(r"\D", "", capture.date), archive, *capture)
            for archive, capture, _ in scan_archives(batches)
        )
        for run in batched(rows, run_rows):
            yield pa.record_batch(list(zip(*sorted(run, key=sort_key))), arrow_schema)

    return list_archives(spark, path).mapInArrow(scan_partition, _RUN_SCHEMA)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the run fragments in one partition. A new fragment starts where the key decreases."""
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches)
    runs = []
    for key in zip(
        *(captures[name].to_numpy().tolist() for name in _SORT_KEY),
        range(len(captures)),
    ):
        if not runs or key < runs[-1][-1]:
            runs.append([])
        runs[-1].append(key)
    url_groups = groupby(merge_runs(runs), itemgetter(0))
    capture_numbers, row_indices = zip(
        *((n, key[-1]) for _, keys in url_groups for n, key in enumerate(keys, 1))
    )
    yield from (
        captures.take(list(row_indices))
        .append_column(
            "part", pa.repeat(TaskContext.get().partitionId(), len(row_indices))
        )
        .append_column("line", pa.array(range(len(row_indices))))
        .append_column("nth", pa.array(capture_numbers))
        .to_batches()
    )


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's row offset, and the last URL key before it with its capture count."""
    range_window = Window.orderBy("part")
    return (
        merged_df.groupBy("part")
        .agg(
            F.count("*").alias("lines"), F.max(F.struct("url_key", "nth")).alias("last")
        )
        .withColumn(
            "captures", F.sum("last.nth").over(range_window.partitionBy("last.url_key"))
        )
        .select(
            "part",
            (F.sum("lines").over(range_window) - F.col("lines")).alias("earlier_lines"),
            F.lag("last.url_key").over(range_window).alias("carried_key"),
            F.lag("captures").over(range_window).alias("carried_captures"),
        )
    )
