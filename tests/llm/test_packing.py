import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthmark.llm.packing import SequencePacker, assemble_sequences, pack_documents
from hearthmark.llm.queries import WORD_TOKENIZER
from hearthmark.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    ids_in,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)


def sum_contiguous_spans(spans: Iterable[tuple]) -> dict:
    """Return the total length per key, asserting that the (key, start, length) spans are contiguous."""
    totals = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@given(st.lists(st.integers(1, 70)), st.integers(1, 32))
def test_packs_each_token_once_into_fewest_sequences(lengths, capacity):
    chunks = SequencePacker(capacity, model_width=2).assign(lengths)
    doc_lengths = sum_contiguous_spans(
        (chunk.document, chunk.start, chunk.length) for chunk in chunks
    )
    sequence_lengths = sum_contiguous_spans(
        (chunk.sequence, chunk.offset, chunk.length) for chunk in chunks
    )
    assert doc_lengths == dict(enumerate(lengths))
    assert len(sequence_lengths) == math.ceil(sum(lengths) / capacity)
    assert all(length <= capacity for length in sequence_lengths.values())


def test_selects_sequence_by_lowest_cost_rather_than_fewest_tokens():
    def assign_sequences(model_width: int) -> list[int]:
        return [
            chunk.sequence
            for chunk in sorted(SequencePacker(16, model_width).assign([10, 6, 5, 3]))
        ]

    assert assign_sequences(model_width=1) == [0, 1, 1, 1]
    assert assign_sequences(model_width=1000) == [0, 1, 1, 0]


def test_cost_variance_is_lower_than_with_sequential_packing():
    packer = SequencePacker(model_width=256)
    lengths = np.random.default_rng(0).lognormal(5, 0.8, 3000).astype(int).clip(1, 1200)
    _, _, chunk_lengths, sequence_ids, _ = np.array(packer.assign(lengths.tolist())).T
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, lengths.sum(), packer.capacity)
    )
    sequential_costs = np.bincount(
        boundaries[:-1] // packer.capacity, packer.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, packer.cost(chunk_lengths)).std()
        < 0.8 * sequential_costs.std()
    )


def test_chunks_reconstruct_documents_regardless_of_partitioning(spark, encoder):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 50_000),
                *(generate_text(n, n % 90) for n in range(300)),
            ]
        )
    )
    options = {"packer": SequencePacker(capacity=100), "pool_bytes": 100_000}
    docs_df = with_clashing_columns(create_corpus_df(spark, [*rows, (None, "no id")]))
    chunks = sorted(pack_documents(docs_df, encoder, **options).collect())
    assert chunks == sorted(
        pack_documents(create_corpus_df(spark, rows, 1), encoder, **options).collect()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    reconstructed = defaultdict(list)
    for chunk in chunks:
        reconstructed[chunk.doc_id] += ids_in(chunk.token_ids)
    assert reconstructed == {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        for doc_id, text in rows
    }
    doc_lengths = sum_contiguous_spans(
        (chunk.doc_id, chunk.start, chunk.length) for chunk in chunks
    )
    sequence_lengths = sum_contiguous_spans(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert all(chunk.doc_tokens == doc_lengths[chunk.doc_id] for chunk in chunks)
    assert max(sequence_lengths.values()) == 100
    assert 100 * len(sequence_lengths) - sum(sequence_lengths.values()) < 4 * 100


@pytest.mark.parametrize("copies, padding", [(2, 0), (3, 10)])
def test_pads_sequence_of_duplicate_rows_unless_length_is_power_of_two(
    spark, encoder, copies, padding
):
    chunks_df = pack_documents(
        create_corpus_df(spark, [(1, "a")] * copies), encoder, packer=SequencePacker(16)
    )
    (sequence,) = assemble_sequences(chunks_df, capacity=16, pad_id=300).collect()
    ids = ids_in(sequence.token_ids)
    assert sequence.piece_lengths == [2] * copies
    assert ids == [ids[0], EOS_TOKEN_ID] * copies + [300] * padding


def test_empty_input_returns_no_rows(spark, encoder):
    assert (
        assemble_sequences(pack_documents(create_corpus_df(spark, []), encoder)).count()
        == 0
    )
