"""A positional inverted index of a corpus, stored as a table and queried in place.

The corpus is indexed in segments of bounded size, without a shuffle. Each row holds the positions
of one term in one segment, so posting lists stay bounded even for the most frequent words. Each
segment also has a header row, keyed by the empty term, with its document ids and word counts.

A search reads only the rows for its query terms and groups them by segment.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.llm.batches import lengths_to_offsets, rebatch_by_text_size
from hearthmark.llm.documents import (
    select_id_and_text,
    text_or_empty,
    configure_arrow_batch_size,
)
from hearthmark.llm.phrases import Phrases, Postings, extract_terms
from hearthmark.runtime import broadcast_with_code, spread

_DOCUMENTS_TERM = ""
# Segment ids start at the task's partition id and increase by this prime, so that they are
# distributed evenly across partitions at search time.
_SEGMENT_STEP = 2**31 - 1
_INDEX_SCHEMA = (
    "segment bigint, term string, positions array<int>, doc_ids array<bigint>"
)
_MATCH_SCHEMA = "segment bigint, slot bigint, doc_id bigint, item_id string, first_word bigint, end_word bigint"


class PositionalIndex:
    """The index stored at ``path``. Documents are keyed by segment and slot within the segment."""

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(_INDEX_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        segment_bytes: int = 8 * 2**20,
    ) -> "PositionalIndex":
        """Index every word of each row with a non-null id. Duplicate rows are separate documents."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId(), _SEGMENT_STEP)
            for segment_id, batch in zip(
                segment_ids, rebatch_by_text_size(batches, segment_bytes)
            ):
                yield from _build_segment_postings(segment_id, batch)

        configure_arrow_batch_size(docs.sparkSession)
        documents = spread(select_id_and_text(docs, id_col, text_col), "doc_id")
        # Sorted positions suit Parquet v2 delta encoding. Dictionary encoding would not help,
        # since positions are unique within a segment.
        options = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
        documents.mapInArrow(index_partition, _INDEX_SCHEMA).write.options(
            **options
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return (segment, slot, doc_id, n_words) for every indexed document."""
        return (
            self.postings.filter(F.col("term") == _DOCUMENTS_TERM)
            .selectExpr(
                "segment", "posexplode(arrays_zip(doc_ids, positions)) AS (slot, own)"
            )
            .selectExpr(
                "segment",
                "bigint(slot) AS slot",
                "own.doc_ids AS doc_id",
                "bigint(own.positions) AS n_words",
            )
        )

    def search(
        self,
        items: DataFrame,
        id_col: str = "item_id",
        text_col: str = "text",
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 2 * 2**20,
    ) -> DataFrame:
        """Find occurrences of ``window`` consecutive words of an item, or all of a shorter item.

        ``slop`` is the total number of intervening words allowed; word order must still match.
        Overlapping matches are merged into one row per span: segment, slot, doc_id, item_id (as a
        string) and the zero-based word range [first_word, end_word). Items are broadcast in blocks
        of about ``block_bytes``, and each block requires one scan of the index.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be at least 1, and slop at least 0.")
        distinct_items = items.select(
            items[id_col].cast("string").alias("item_id"),
            text_or_empty(items, text_col).alias("text"),
        ).distinct()
        total_bytes = (
            distinct_items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
        )
        num_blocks = math.ceil(total_bytes / block_bytes)
        item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_matches = (
            self._search_block(
                distinct_items.filter(item_block == block).toArrow(), window, slop
            )
            for block in range(num_blocks)
        )
        return reduce(DataFrame.union, block_matches)

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        phrases = Phrases(items["text"].combine_chunks(), window, slop)
        broadcast_query = broadcast_with_code(
            spark, (phrases, items["item_id"].combine_chunks())
        )

        def match_segment(rows: pa.Table) -> pa.Table:
            query_phrases, item_ids = broadcast_query.value
            is_header = pc.equal(rows["term"], _DOCUMENTS_TERM)
            header = rows.filter(is_header)
            doc_offsets = lengths_to_offsets(header["positions"][0].values.to_numpy())
            postings = Postings(query_phrases.terms, rows.filter(pc.invert(is_header)))
            item, first, end = query_phrases.find(postings, doc_offsets)
            slot = np.searchsorted(doc_offsets, first, "right") - 1
            return pa.table(
                {
                    "segment": pa.repeat(header["segment"][0], len(slot)),
                    "slot": slot,
                    "doc_id": header["doc_ids"][0].values.take(slot),
                    "item_id": item_ids.take(item),
                    "first_word": first - doc_offsets[slot],
                    "end_word": end - doc_offsets[slot],
                }
            )

        terms = pa.table({"term": [_DOCUMENTS_TERM, *phrases.terms.to_pylist()]})
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.postings.join(
                F.broadcast(spark.createDataFrame(terms)), "term", "left_semi"
            )
            .withColumn("task", (F.col("segment") % num_partitions).cast("int"))
            .repartitionById(num_partitions, "task")
            .groupBy("task", "segment")
            .applyInArrow(match_segment, _MATCH_SCHEMA)
        )


def _build_segment_postings(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(
        terms: pa.Array, positions: pa.Array, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        columns = [pa.repeat(segment_id, len(terms)), terms, positions, doc_ids]
        return pa.record_batch(columns, ["segment", "term", "positions", "doc_ids"])

    terms, term_ids, words_per_doc = extract_terms(batch["text"])
    doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
    word_counts = pa.ListArray.from_arrays(
        [0, len(batch)], words_per_doc.astype(np.int32)
    )
    yield to_record_batch(pa.array([_DOCUMENTS_TERM]), word_counts, doc_ids)

    sort_keys = np.left_shift(term_ids, 32, dtype=np.int64)
    sort_keys |= np.arange(len(term_ids), dtype=np.int32)
    sort_keys.sort()
    term_offsets = lengths_to_offsets(np.bincount(term_ids)).astype(np.int32)
    positions = pa.ListArray.from_arrays(term_offsets, sort_keys.astype(np.int32))
    yield to_record_batch(terms, positions, pa.nulls(len(terms), doc_ids.type))
