"""Executor-side text helpers: size-bounded batching, word tokenization and ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20


class WordBatch(NamedTuple):
    """The words of several texts, concatenated and encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    word_counts = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.arange(offsets[-1], dtype=np.int32)
    indices += np.repeat((starts - offsets[:-1]).astype(np.int32), lengths)
    return indices


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of text, without splitting any text."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        while len(end_offsets):
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_bytes)) + 1, len(end_offsets)
            )
            buffered.append(batch[:n_rows])
            remaining_bytes -= end_offsets[n_rows - 1]
            batch = batch[n_rows:]
            end_offsets = end_offsets[n_rows:] - end_offsets[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)
    # Python workers are reused, and Arrow's pool would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()
