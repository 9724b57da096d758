from functools import cache
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hearthmark.llm.queries import PIECE_MODEL
from hearthmark.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_same_rows


@cache
def library_and_counter() -> tuple[SentencePieceProcessor, TokenCounter]:
    model_bytes = Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    return SentencePieceProcessor(model_proto=model_bytes), TokenCounter(model_bytes)


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 0}) == 2
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {"aa": 0}) == 0


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text(" ▁\n\tthein.=-é日😀", max_size=80))
def test_token_count_matches_sentencepiece(text):
    tokenizer, counter = library_and_counter()
    assert counter.count(text) == len(tokenizer.encode(text))


def test_word_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr("hearthmark.llm.token_counts.REMEMBERED_WORDS", 10)
    tokenizer, counter = library_and_counter()
    assert counter.count(generate_text(3, 500)) == len(
        tokenizer.encode(generate_text(3, 500))
    )


def test_counts_tokens_in_every_row_without_truncation(spark):
    tokenizer, _ = library_and_counter()
    text_at_limit = " ".join(["the"] * 4096)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "ab" * 50_000,
        text_at_limit,
        f"{text_at_limit} the",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    counts_df = count_tokens(
        with_clashing_columns(create_corpus_df(spark, rows)),
        tokenizer_path(PIECE_MODEL),
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": (num_tokens := len(tokenizer.encode(text or ""))),
            "over_limit": num_tokens > 4096,
        }
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_corpus_df(spark, []), tokenizer_path(PIECE_MODEL)).collect()
        == []
    )
