"""Cost-balanced packing of documents into training sequences.

Attention cost is quadratic in document length, so sequences with the same token count can differ
in compute time. Documents are placed longest first, each in the lowest-cost sequence it fits in.

Documents are hash-partitioned into pools of bounded size, which mixes sources and lets a single
task pack each pool. A pool uses the minimum number of sequences, so its total padding is less than
one sequence. The result is independent of input row order and partitioning.

A null or empty text encodes to just the EOS token, and texts longer than the capacity are split.
Duplicate rows are packed separately, and ties in length are broken by id. Rows with a null id are
dropped, other columns are ignored regardless of name, and empty input produces an empty result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmark.llm.batches import lengths_to_offsets, ranges, rebatch_by_text_size
from hearthmark.llm.documents import select_id_and_text, configure_arrow_batch_size
from hearthmark.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, TokenIds
from hearthmark.runtime import cores, broadcast_with_code

_SEQUENCES_PER_POOL = 2**32
_POOLS_PER_TASK = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, cost double, token_ids binary"
)


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of ``capacity`` tokens for a transformer with hidden size ``model_width``."""

    capacity: int = 2048
    model_width: int = 2048

    def __post_init__(self):
        if self.capacity < 1 or self.model_width < 1:
            raise ValueError("capacity and model_width must be at least 1.")

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return per-layer FLOPs (24*n*w^2 dense plus 4*n^2*w attention) in units of 24*w^2."""
        return length + length * length / (6 * self.model_width)

    def assign(self, lengths: Sequence[int]) -> list[Piece]:
        """Assign documents of the given lengths to sequences.

        A piece that fits nowhere is split to fill the sequence with the most free space.
        """
        pending = [
            (-min(self.capacity, length - start), document, start)
            for document, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        heapify(pending)
        # Pieces are popped longest first. A sequence stays in the fill heap until the current
        # piece fits, then moves to the cost heap.
        fill_heap = [
            (0, 0.0, index) for index in range(math.ceil(sum(lengths) / self.capacity))
        ]
        cost_heap, pieces = [], []
        while pending:
            neg_length, document, start = heappop(pending)
            length = -neg_length
            while fill_heap and fill_heap[0][0] + length <= self.capacity:
                fill, cost, sequence = heappop(fill_heap)
                heappush(cost_heap, (cost, sequence, fill))
            if cost_heap:
                cost, sequence, fill = heappop(cost_heap)
            else:
                fill, cost, sequence = heappop(fill_heap)
                free_space = self.capacity - fill
                heappush(pending, (free_space - length, document, start + free_space))
                length = free_space
            pieces.append(Piece(document, start, length, sequence, fill))
            if fill + length < self.capacity:
                heappush(fill_heap, (fill + length, cost + self.cost(length), sequence))
        return pieces


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    id_col: str = "doc_id",
    text_col: str = "text",
    packer: SequencePacker = SequencePacker(),
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are doc_id, start, length, doc_tokens, sequence_id, offset, cost and token_ids.
    ``start`` is the piece's position in its document and ``offset`` its position in its sequence.
    ``token_ids`` holds little-endian uint32 values. Sequence ids are unique but not consecutive.
    """
    spark = docs.sparkSession
    documents = select_id_and_text(docs, id_col, text_col)
    broadcast_encoder = broadcast_with_code(spark, encoder)
    configure_arrow_batch_size(spark)

    def pack_pool(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() * _SEQUENCES_PER_POOL
        for batch in rebatch_by_text_size(batches, 4 * pool_bytes):
            pool = batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            token_ids, lengths = broadcast_encoder.value.encode(pool["text"])
            document, start, length, sequence, offset = np.array(
                packer.assign(lengths.tolist())
            ).T
            piece_token_ids = token_ids[
                ranges(lengths_to_offsets(lengths)[document] + start, length)
            ]
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(document),
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[document],
                    "sequence_id": next_sequence_id + sequence,
                    "offset": offset,
                    "cost": packer.cost(length),
                    "token_ids": TokenIds(piece_token_ids, length).to_arrow(),
                }
            )
            next_sequence_id += int(sequence.max()) + 1

    total_bytes = documents.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_pools = math.ceil(total_bytes / pool_bytes)
    num_partitions = min(num_pools, max(cores(spark), num_pools // _POOLS_PER_TASK))
    return (
        documents.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
        )
        .repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its cost, piece_lengths and token_ids.

    ``piece_lengths`` defines the attention boundaries. A sequence is padded to ``capacity`` unless
    its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length"), F.sum("cost"))
        .toDF("sequence_id", "pieces", "n_tokens", "cost")
        .select(
            "sequence_id",
            "n_tokens",
            "cost",
            F.col("pieces.length").alias("piece_lengths"),
            F.rpad(
                token_ids,
                (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
                padding,
            ).alias("token_ids"),
        )
    )
