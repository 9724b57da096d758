"""Count byte-pair encoding (BPE) tokens with a heap and a linked list, without building token ids.

A text starts as one symbol per character. The adjacent pair with the lowest rank is merged,
leftmost first, until no pair is in the vocabulary. The token count is the number of initial symbols
minus the number of merges, and equals the SentencePiece output length without BOS or EOS tokens.
"""

import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hearthmark.llm.documents import text_or_empty, configure_arrow_batch_size
from hearthmark.runtime import broadcast_with_code

REMEMBERED_WORDS = 1_300_000

_MAX_CACHED_WORD_LENGTH = 40
# SentencePiece's whitespace marker. A word is a run of markers plus the text up to the next one.
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 4096,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit per row, including duplicates and null ids.

    ``model_path`` is a SentencePiece BPE model with byte fallback. Texts are never truncated; a
    null or empty text has zero tokens. A count equal to ``limit`` is not over the limit. Other
    columns are ignored regardless of their names, and empty input produces an empty result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    counter = broadcast_with_code(
        docs.sparkSession, TokenCounter(Path(model_path).read_bytes())
    )

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [counter.value.count(text.as_py()) for text in texts], pa.int64()
        )

    text = text_or_empty(docs, text_col)
    return docs.select(
        docs[id_col].alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_tokens_udf(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_merges(word: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in ``word``, always merging the lowest-ranked adjacent pair first.

    A symbol is identified by its start index, and a pair by its span. The heap uses lazy deletion:
    entries invalidated by an earlier merge are skipped when popped.
    """
    size, get_rank = len(word), ranks.get
    heap = [
        (rank, left, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(word[left : left + 2])) is not None
    ]
    heapify(heap)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_start[left]
        if next_start[right] != end:
            continue
        # Point the removed right symbol past the end of the word to invalidate its heap entries.
        next_start[left], next_start[right], prev_start[end] = end, size, left
        merges += 1
        if left and (rank := get_rank(word[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], end))
        if end < size and (rank := get_rank(word[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, next_start[end]))
    return merges


class TokenCounter:
    """Counts and caches tokens per word, which is valid because no piece spans two words."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        }
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        self._words = _WordCountCache(
            {piece: rank_by_score[score] for piece, score in scores.items()}
        )
        probe_text = (
            "".join(list(scores)[::7]).replace(_SPACE, " ") + " \U0010fffd\U0010fffd"
        )
        has_multiword_piece = any(_SPACE in piece.lstrip(_SPACE) for piece in scores)
        if has_multiword_piece or self.count(probe_text) != len(
            processor.encode(probe_text)
        ):
            raise ValueError(
                "This is no byte-pair model of single words with byte fallback."
            )

    def count(self, text: str) -> int:
        return sum(
            map(self._words.__getitem__, _WORD.findall(self._model.normalize(text)))
        )


class _WordCountCache(dict):
    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.alphabet = frozenset(piece for piece in ranks if len(piece) == 1)

    def __missing__(self, word: str) -> int:
        num_symbols = len(word)
        if not self.alphabet.issuperset(word):
            # Byte fallback: an out-of-vocabulary character counts as one symbol per UTF-8 byte.
            num_symbols = sum(
                1 if char in self.alphabet else len(char.encode()) for char in word
            )
        count = num_symbols - count_merges(word, self.ranks)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count
