"""Encode full texts as token ids, matching the tokenizers library without special tokens."""

import string
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from hearthmark.llm.batches import (
    lengths_to_offsets,
    slices_by_size,
    ranges,
    split_words,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 * 2**20
STEP_BYTES = 8 * 2**20

_WORDS_PER_CALL = 256
# Punctuation, excluding the brackets used in special tokens.
_PUNCTUATION = string.punctuation.translate(str.maketrans("", "", "<>[]"))
_PROBE_TEXT = " It's a\ttest:  New York,\n\n12 3 -- \r\n ' s \x0b\x0c é ́ 日本 語 ! ! "


class TokenIds(NamedTuple):
    """The concatenated token ids of several texts, with each text's token count."""

    ids: np.ndarray
    lengths: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return one binary value per text, holding its little-endian unsigned 32-bit ids."""
        offsets = (lengths_to_offsets(self.lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.ids)]
        return pa.Array.from_buffers(pa.binary(), len(self.lengths), buffers)


class TextEncoder:
    """Encodes texts and appends ``end_id`` to each, without truncation or padding.

    A tokenizer that discards whitespace encodes a word identically in any context, so each distinct
    word is tokenized once and cached. Other tokenizers receive full texts. If case and trailing
    punctuation also do not affect a word's ids, its variants share one cache entry.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        tokenizer = self._load()
        self._by_word = _ignores_whitespace(tokenizer)
        self._by_stem = _supports_stem_splitting(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> TokenIds:
        encode = self._encode_words if self._by_word else self._encode_whole
        chunks = slices_by_size(pc.binary_length(texts).to_numpy(), STEP_BYTES)
        ids, lengths = map(
            np.concatenate, zip(*(encode(texts[chunk]) for chunk in chunks))
        )
        return TokenIds(np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit the words in a batch.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> TokenIds:
        ids_per_text = [
            _encode_text(self._tokenizer, text) for text in texts.to_pylist()
        ]
        lengths = np.fromiter(map(len, ids_per_text), np.int64)
        return TokenIds(
            np.fromiter(chain.from_iterable(ids_per_text), TOKEN_ID_DTYPE), lengths
        )

    def _encode_words(self, texts: pa.Array) -> TokenIds:
        """Encode via the word cache, freeing unused Arrow memory between steps to limit peaks."""
        vocabulary, codes, word_counts = split_words(texts)
        pa.default_memory_pool().release_unused()
        parts = _split_stems_and_suffixes(vocabulary) if self._by_stem else [vocabulary]
        encoded_parts = pa.concat_arrays(parts).dictionary_encode()
        cache_indices = self._places_of(encoded_parts.dictionary)[
            encoded_parts.indices.to_numpy()
        ]
        indices_by_word = cache_indices.reshape(len(parts), -1).T.ravel()
        word_tokens = _concat_runs(
            self._ids,
            self._bounds,
            indices_by_word,
            np.full(len(vocabulary), len(parts)),
        )
        pa.default_memory_pool().release_unused()
        return _concat_runs(
            word_tokens.ids, lengths_to_offsets(word_tokens.lengths), codes, word_counts
        )

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, tokenizing and caching any misses."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > REMEMBERED_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        batch_ids = (
            _encode_text(self._tokenizer, "\n".join(batch) + "\n") for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), TOKEN_ID_DTYPE)
        delimiters = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        self._bounds = np.append(
            self._bounds, len(self._ids) + delimiters - np.arange(len(words))
        )
        self._ids = np.append(self._ids, np.delete(ids, delimiters))
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._bounds = np.empty(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)


def _concat_runs(
    ids: np.ndarray, offsets: np.ndarray, runs: np.ndarray, counts: np.ndarray
) -> TokenIds:
    """Concatenate selected ``runs`` of ``ids``, split at ``offsets``, in groups of ``counts``."""
    starts = offsets[runs]
    sizes = offsets[1:][runs] - starts
    return TokenIds(
        ids[ranges(starts, sizes)],
        np.diff(lengths_to_offsets(sizes)[lengths_to_offsets(counts)]),
    )


def _split_stems_and_suffixes(words: pa.Array) -> list[pa.Array]:
    """Split words like "Word," into stem "word" and suffix ",". Other forms are left unchanged."""
    if not len(words):
        return [words]
    _, offsets_buffer, data = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
    can_split = np.asarray(pc.utf8_is_alpha(stems)) & (
        np.frombuffer(data, np.uint8)[stem_ends - 1] < 128
    )
    suffix_offsets = np.column_stack(
        [np.where(can_split, stem_ends, offsets[1:]), offsets[1:]]
    ).ravel()
    segments = pa.StringArray.from_buffers(
        2 * len(words) - 1, pa.py_buffer(suffix_offsets), data
    )
    return [pc.if_else(can_split, pc.ascii_lower(stems), words), segments[::2]]


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only separates words and is never part of a token."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    per_word_ids = [
        token for word in _PROBE_TEXT.split() for token in _encode_text(tokenizer, word)
    ]
    return _encode_text(tokenizer, _PROBE_TEXT) == per_word_ids


def _supports_stem_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer lowercases and splits punctuation from letters.

    It must also have no added token made up solely of letters and punctuation.
    """

    def splits_punctuation(mark: str) -> bool:
        expected_ids = _encode_text(tokenizer, string.ascii_lowercase) + _encode_text(
            tokenizer, mark
        )
        is_split = len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{mark}")) == 2
        return (
            is_split
            and _encode_text(tokenizer, string.ascii_uppercase + mark) == expected_ids
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(
        all(char.isalpha() or char in _PUNCTUATION for char in token)
        for token in added_tokens
    ):
        return False
    return tokenizer.pre_tokenizer is not None and all(
        map(splits_punctuation, _PUNCTUATION)
    )
