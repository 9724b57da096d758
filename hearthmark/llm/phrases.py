"""Phrase and proximity matching on the posting lists of one index segment."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthmark.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    slices_by_size,
    ranges,
    split_words,
)

_CANDIDATE_BATCH_SIZE = 2**20
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def extract_terms(texts: pa.Array) -> WordBatch:
    """Tokenize texts into runs of alphanumeric or non-ASCII characters, lowercasing only ASCII."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(_TERM_TRANSLATION_TABLE)),
    ]
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


class Postings:
    """The (term, positions) posting lists for a vocabulary, stored as one sorted array."""

    def __init__(self, vocabulary: pa.Array, rows: pa.Table):
        row_term_ids = pc.index_in(rows["term"], vocabulary).to_numpy()
        posting_lists = rows["positions"].take(np.argsort(row_term_ids))
        self.counts = np.zeros(len(vocabulary), np.int64)
        self.counts[np.sort(row_term_ids)] = pc.list_value_length(
            posting_lists
        ).to_numpy()
        self._starts = lengths_to_offsets(self.counts)
        self._positions = pc.list_flatten(posting_lists).to_numpy()
        term_ids = np.repeat(np.arange(len(vocabulary)), self.counts)
        self._keys = np.append(term_ids << 32 | self._positions, len(vocabulary) << 32)

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[ranges(self._starts[term_ids], self.counts[term_ids])]

    def distance(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence at or after it.

        If there is no such occurrence, the distance exceeds the length of any segment.
        """
        search_keys = (term_ids << 32) + positions
        return self._keys[np.searchsorted(self._keys, search_keys)] - search_keys


class Phrases:
    """The distinct sliding windows of each text, as rows of term ids and offsets in the window.

    A text shorter than the window yields one window, padded by repeating its last term and offset.
    """

    def __init__(self, texts: pa.Array, window: int, slop: int):
        self.terms, term_ids, word_counts = extract_terms(texts)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        items = np.repeat(np.arange(len(texts)), window_counts)
        offsets = np.minimum(np.arange(window), word_counts[items, None] - 1)
        window_terms = term_ids[
            ranges(lengths_to_offsets(word_counts)[:-1], window_counts)[:, None]
            + offsets
        ]
        _, unique_indices = np.unique(
            np.column_stack([items, window_terms]), axis=0, return_index=True
        )
        self._items = items[unique_indices]
        self._terms = window_terms[unique_indices]
        self._offsets = offsets[unique_indices].astype(np.int32)
        self._slop = slop

    def find(self, postings: Postings, doc_offsets: np.ndarray) -> np.ndarray:
        """Return matching spans as three rows: item indices, start positions and exclusive ends.

        ``doc_offsets`` gives the document boundaries, which a match may not cross.
        """
        candidates = np.flatnonzero((postings.counts > 0)[self._terms].all(axis=1))
        min_counts = postings.counts[self._terms[candidates]].min(axis=1)
        spans = [np.empty((3, 0), np.int64)]
        for batch_slice in slices_by_size(
            min_counts * (self._slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            windows, first = self._intersect(postings, candidates[batch_slice])
            windows, first, last = self._in_order(postings, windows, first)
            within_doc = (
                last < doc_offsets[np.searchsorted(doc_offsets, first, "right")]
            )
            spans.append(
                _merge_overlapping_spans(
                    np.stack([self._items[windows], first, last + 1])[:, within_doc]
                )
            )
        return _merge_overlapping_spans(np.hstack(spans))

    def _intersect(
        self, postings: Postings, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate starts from each window's rarest term, then filter by the other terms."""
        frequency_order = np.argsort(postings.counts[self._terms[windows]], axis=1)
        term_ids, offsets = (
            np.take_along_axis(matrix[windows], frequency_order, 1).astype(np.int64).T
            for matrix in (self._terms, self._offsets)
        )
        rows = np.repeat(
            np.arange(len(windows)), postings.counts[term_ids[0]] * (self._slop + 1)
        )
        shifted = postings.positions(term_ids[0])[:, None] - np.arange(self._slop + 1)
        first = shifted.ravel() - offsets[0, rows]
        rows, first = rows[first >= 0], first[first >= 0]
        for term_id, offset in zip(term_ids[1:], offsets[1:]):
            within_slop = (
                postings.distance(term_id[rows], first + offset[rows]) <= self._slop
            )
            rows = rows[within_slop]
            first = first[within_slop]
        return windows[rows], first

    def _in_order(
        self, postings: Postings, windows: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates whose terms occur in order, and find the last position of each match."""
        is_start = (
            postings.distance(self._terms[windows, 0].astype(np.int64), first) == 0
        )
        windows, first, last = windows[is_start], first[is_start], first[is_start]
        for column in range(1, self._terms.shape[1]):
            offset = self._offsets[windows, column]
            earliest = last + offset - self._offsets[windows, column - 1]
            term_ids = self._terms[windows, column].astype(np.int64)
            last = earliest + postings.distance(term_ids, earliest)
            within_slop = last - first - offset <= self._slop
            windows = windows[within_slop]
            first = first[within_slop]
            last = last[within_slop]
        return windows, first, last


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each item."""
    item, first, end = spans[:, np.lexsort(spans[::-1])]
    max_end = np.maximum.accumulate((item << 32) + end)
    is_new_span = np.ones(len(item), bool)
    is_new_span[1:] = ((item << 32) + first)[1:] >= max_end[:-1]
    return np.stack(
        [
            item[is_new_span],
            first[is_new_span],
            max_end[np.roll(is_new_span, -1)] - (item[is_new_span] << 32),
        ]
    )
