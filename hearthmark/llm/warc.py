"""Write pages to WARC archives with deduplicated payloads, and read archives back.

Null HTML becomes an empty payload, a null or empty URL becomes about:blank, and a missing timestamp
defaults to the Unix epoch. URL characters that are invalid in a header are percent-encoded.
Payloads are never truncated, and duplicate rows each get a record. Rows with a null id are dropped,
other columns are ignored regardless of their names, and empty input produces no archives.
"""

from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmark.llm.documents import (
    with_join_hint,
    text_or_empty,
    configure_arrow_batch_size,
)
from hearthmark.llm.files import (
    create_output_folder,
    created,
    open_input_file,
    part_file_name,
)
from hearthmark.llm.skew import with_group_aggregates
from hearthmark.llm.warc_records import (
    Capture,
    iter_captures,
    build_warcinfo_record,
    build_page_record,
)
from hearthmark.runtime import spread
from hearthmark.sources.folders import ScratchSpace

CAPTURE_SCHEMA = (
    "url string, date string, offset bigint, length bigint, record_type string,"
    " payload_digest string, payload_bytes bigint, page_id bigint, refers_to bigint"
)

_PAGE_BATCH_SIZE = 256


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per page to the new folder ``path`` and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id gets the response record, and the others get revisit records that refer to it. A
    task rolls over to a new archive after ``archive_bytes``.
    """
    configure_arrow_batch_size(pages.sparkSession)
    folder = create_output_folder(pages.sparkSession, path)
    output_path = folder.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_index, first_row in enumerate(rows):
            file_name = part_file_name(file_index, "warc.gz")
            num_records = 0
            with created(output_path, file_name) as stream:
                size = stream.write(
                    build_warcinfo_record(
                        f"{output_path}/{file_name}", first_row["date"]
                    )
                )
                for row in chain([first_row], rows):
                    size += stream.write(build_page_record(**row))
                    num_records += 1
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [file_name], "records": [num_records], "bytes": [size]}
            )

    epoch_seconds = (
        F.unix_seconds(pages[time_col].cast("timestamp")) if time_col else F.lit(0)
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_timestamp = F.timestamp_add(
        "second", F.coalesce(epoch_seconds, F.lit(0)), epoch
    )
    captures_df = pages.where(pages[id_col].isNotNull()).select(
        pages[id_col].cast("long").alias("page_id"),
        pages[url_col].cast("string").alias("url"),
        F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        text_or_empty(pages, html_col).cast("binary").alias("payload"),
    )
    hashed_df = captures_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    with ScratchSpace(pages.sparkSession) as scratch:
        revisits_df = _find_revisits(
            hashed_df.where(F.length("payload") >= min_revisit_bytes), scratch
        )
        joined_df = spread(hashed_df, "page_id").join(
            with_join_hint(revisits_df), ["page_id", "digest"], "left"
        )
        # Sort deterministically so that a retried task writes identical archives.
        sorted_df = joined_df.sortWithinPartitions(
            "page_id", "date", "url", "digest"
        ).drop("digest")
        manifest_df = sorted_df.mapInArrow(
            write_partition, "archive string, records bigint, bytes bigint"
        )
        return folder.write_parquet("manifest", manifest_df)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's response and revisit records: archive, ``Capture`` fields and payload."""
    schema = StructType.fromDDL(f"archive string, {CAPTURE_SCHEMA}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file_name, *capture, payload)
            for file_name, capture, payload in scan_archives(batches)
        )
        for chunk in batched(rows, _PAGE_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return list_archives(spark, path).mapInArrow(read_partition, schema)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the paths of a folder's ``*.warc.gz`` files, partitioned by file size."""
    return spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").select(
        "path"
    )


def scan_archives(
    paths: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Capture, bytes | None]]:
    """Stream (file name, capture, payload) tuples from the archives assigned to a task."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in paths):
        file_name = path.rpartition("/")[2]
        with open_input_file(path) as stream:
            for capture, payload in iter_captures(stream):
                yield file_name, capture, payload


def _find_revisits(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (digest, page_id, refers_to) for pages that duplicate a smaller id's payload."""
    digests_df = scratch.save(pages.select("page_id", "digest"))
    id_bounds = F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    duplicates_df = with_group_aggregates(
        digests_df, "digest", *id_bounds, having="refers_to < last", by="page_id"
    )
    return scratch.save(
        duplicates_df.where("page_id > refers_to").drop("last").distinct()
    )
