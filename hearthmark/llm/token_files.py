"""Write and read a corpus as binary files of token ids, sorted by ascending document id.

A file is a sequence of ``pfor`` blocks followed by a footer of little-endian 64-bit integers: the
byte offset of each block and of the end of the last block, the document ids, their token counts,
the block and document counts, and a magic number. This allows random access to any token range
without reading earlier blocks. The ``manifest`` table, written last, lists the files in order.

A null or empty text is encoded as just the end token, and texts are never truncated. Rows with
duplicate ids are all written, ordered by text. Rows with a null id are dropped, other columns are
ignored regardless of their names, and empty input produces an empty manifest.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmark.llm import pfor
from hearthmark.llm.batches import (
    lengths_to_offsets,
    slices_by_size,
    rebatch_by_text_size,
)
from hearthmark.llm.documents import select_id_and_text, configure_arrow_batch_size
from hearthmark.llm.files import (
    create_output_folder,
    created,
    open_input_file,
    part_file_name,
)
from hearthmark.llm.tokenizing import STEP_BYTES, TOKEN_ID_DTYPE, TextEncoder, TokenIds
from hearthmark.runtime import broadcast_with_code
from hearthmark.sources.folders import Folder

_INDEX_ENTRY_DTYPE = np.dtype("<i8")
_TRAILER_FORMAT = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC = b"TOKPFOR1"
_TOKENS_PER_READ = 2**19
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)
_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint,"
    " bytes bigint"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    id_col: str = "doc_id",
    text_col: str = "text",
    percentile: float = 90,
    file_tokens: int = 2**28,
) -> DataFrame:
    """Tokenize each text in full, write to the new folder ``path`` and return the manifest.

    Each block is packed at the bit width that fits ``percentile`` percent of its values. A task
    rolls over to a new file after writing ``file_tokens`` tokens; no document spans two files.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must be from 0 to 100.")
    configure_arrow_batch_size(docs.sparkSession)
    folder = create_output_folder(docs.sparkSession, path)
    output_path = folder.path
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = rebatch_by_text_size(batches, STEP_BYTES)
        for file_index, first_batch in enumerate(resized_batches):
            file_name = part_file_name(file_index, "pfor")
            with created(output_path, file_name) as stream:
                writer = TokenFileWriter(stream, percentile)
                for batch in chain([first_batch], resized_batches):
                    tokens = broadcast_encoder.value.encode(batch["text"])
                    writer.append(batch["doc_id"].to_numpy(), tokens)
                    if writer.tokens >= file_tokens:
                        break
                file_stats = writer.finish()
            yield pa.RecordBatch.from_pylist([{"file": file_name, **file_stats}])

    preceding_window = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .withColumn(
            "first_token", F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0))
        )
    )
    return folder.write_parquet("manifest", manifest_df)


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Return one row per document: doc_id, start (global token offset), n_tokens and token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers. ``between`` is an inclusive range of
    document ids; only the files and blocks that contain those documents are read.
    """
    input_uri = Folder(spark, path).uri()
    min_doc_id, max_doc_id = between

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input_file(f"{input_uri}/{entry['file']}") as stream:
                reader = TokenFileReader(stream)
                selected = np.flatnonzero(
                    (reader.doc_ids >= min_doc_id) & (reader.doc_ids <= max_doc_id)
                )
                for chunk in slices_by_size(reader.lengths[selected], _TOKENS_PER_READ):
                    rows = selected[chunk]
                    ids = reader.read(
                        reader.starts[rows[0]], reader.starts[rows[-1] + 1]
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[rows],
                            "start": reader.starts[rows] + entry["first_token"],
                            "n_tokens": reader.lengths[rows],
                            "token_ids": TokenIds(ids, reader.lengths[rows]).to_arrow(),
                        }
                    )

    files_df = spark.read.parquet(f"{input_uri}/manifest").filter(
        (F.col("last_doc_id") >= min_doc_id) & (F.col("first_doc_id") <= max_doc_id)
    )
    return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


class TokenFileWriter:
    """Appends documents to a stream, buffering token ids only until they fill a block."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.tokens = 0
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []

    def append(self, doc_ids: np.ndarray, tokens: TokenIds) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(tokens.lengths)
        self.tokens += len(tokens.ids)
        ids = np.concatenate([self._waiting, tokens.ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> dict[str, int]:
        """Flush the last block, write the footer and return the file's statistics."""
        self._write_blocks(self._waiting)
        block_starts = lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_ids = np.concatenate(self._doc_ids)
        index = np.concatenate([block_starts, doc_ids, *self._lengths]).astype(
            _INDEX_ENTRY_DTYPE
        )
        self._stream.write(index.tobytes())
        self._stream.write(
            struct.pack(_TRAILER_FORMAT, len(block_starts) - 1, len(doc_ids), _MAGIC)
        )
        return {
            "first_doc_id": int(doc_ids[0]),
            "last_doc_id": int(doc_ids[-1]),
            "documents": len(doc_ids),
            "tokens": self.tokens,
            "bytes": self._stream.tell(),
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, sizes = pfor.encode(ids, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(sizes)


class TokenFileReader:
    """Random-access file reader exposing ``doc_ids``, ``lengths`` and token offsets ``starts``."""

    def __init__(self, stream: pa.NativeFile):
        index_end = max(stream.size() - _TRAILER_BYTES, 0)
        trailer = stream.read_at(_TRAILER_BYTES, index_end)
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a whole token file.")
        num_blocks, num_docs, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        index_size = (num_blocks + 1 + 2 * num_docs) * _INDEX_ENTRY_DTYPE.itemsize
        index = np.frombuffer(
            stream.read_at(index_size, index_end - index_size), _INDEX_ENTRY_DTYPE
        )
        self._stream = stream
        self._block_starts = index[: num_blocks + 1]
        self.doc_ids, self.lengths = index[num_blocks + 1 :].reshape(2, num_docs)
        self.starts = lengths_to_offsets(self.lengths)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from offset ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self._block_starts[
            start // pfor.BLOCK_SIZE : (end - 1) // pfor.BLOCK_SIZE + 2
        ]
        data = self._stream.read_at(offsets[-1] - offsets[0], offsets[0])
        ids = pfor.decode(np.frombuffer(data, np.uint8), offsets[:-1] - offsets[0])
        return ids[start % pfor.BLOCK_SIZE :][: end - start]
