"""Word shingling and Jaccard similarity for near-duplicate detection."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthmark.llm.batches import lengths_to_offsets, ranges, split_words
from hearthmark.llm.setsketch import mix_bits


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is ``words``
    consecutive words. A shorter text yields one shingle, and a text with no words yields none.
    """

    percent: int = 80
    words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError("percent must be from 1 to 100, and words at least 1.")

    @property
    def threshold(self) -> float:
        return self.percent / 100

    def shingles(self, text: str) -> set[bytes]:
        words = text.encode().lower().split()
        width = min(self.words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text."""
        vocabulary, codes, word_counts = split_words(pc.ascii_lower(texts))
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        # Zero-pad each text so that shingles do not cross text boundaries.
        starts = lengths_to_offsets(word_counts + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[ranges(starts[:-1], word_counts)] = word_hashes[codes]
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(self.words):
            hashes = mix_bits(hashes + padded[shift : shift + len(hashes)])
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.words + 1, 1), 0
        )
        for start, count in zip(starts.tolist(), shingle_counts.tolist()):
            text_hashes = np.sort(hashes[start : start + count])
            yield np.concatenate(
                [text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]]
            )
