import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthmark.llm import pfor
from hearthmark.llm.batches import lengths_to_offsets
from hearthmark.llm.queries import WORD_TOKENIZER
from hearthmark.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from hearthmark.llm.tokenizing import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    ids_in,
    generate_text,
    tokenizer_path,
    with_clashing_columns,
)

EOS_TOKEN_ID = 2
EDGE_CASE_CHARS = " \n'sSJa.,|=1Σé\u0301\u030c\u0338"


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def library_and_encoder(request) -> tuple[Tokenizer, TextEncoder]:
    path = tokenizer_path(request.param)
    return Tokenizer.from_file(path), TextEncoder(path, EOS_TOKEN_ID)


@pytest.fixture
def encoder() -> TextEncoder:
    return TextEncoder(tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 900),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trip(seed, count, bits, percentile):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**bits, count) >> rng.integers(0, 1 + seed % 32, count)
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, lengths_to_offsets(sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_pfor_patches_outliers_without_increasing_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[[5, 200]] += 2**18
    data, _ = pfor.encode(values)
    assert bytes(data[:7]) == (1_000_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert len(data) == 7 + 3 * 32 + 2 * 3


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]) | st.text(EDGE_CASE_CHARS),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(library_and_encoder, texts):
    tokenizer, encoder = library_and_encoder
    encoded = encoder.encode(pa.array(texts)).to_arrow().to_pylist()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]
    assert list(map(ids_in, encoded)) == expected


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    texts = pa.array([generate_text(1, 500)])
    expected_ids = encoder.encode(texts).ids
    monkeypatch.setattr("hearthmark.llm.tokenizing.REMEMBERED_BYTES", 0)
    encoder.encode(pa.array([generate_text(2, 500)]))
    assert np.array_equal(encoder.encode(texts).ids, expected_ids)


def test_token_files_contain_all_documents_in_order(
    spark, uncoalesced, tmp_path, encoder, monkeypatch
):
    # Files only roll over between steps, so a small step size forces multiple files per task.
    monkeypatch.setattr("hearthmark.llm.token_files.STEP_BYTES", 1000)
    texts = [
        generate_text(0, 400_000),
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 7 * n) for n in range(60)),
    ]
    rows = [
        *((3 * n - 20, text) for n, text in enumerate(texts)),
        *[(1000, "a")] * 2,
        (1000, "b"),
    ]
    docs_df = with_clashing_columns(
        create_corpus_df(uncoalesced, [*reversed(rows), (None, "no id")])
    )
    path = str(tmp_path / "token files")
    manifest = write_token_files(docs_df, path, encoder, file_tokens=1000).collect()
    assert len(manifest) > 8

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, text in rows
    ]
    offsets = lengths_to_offsets([len(ids) for ids in ids_per_doc]).tolist()
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]

    def read_documents(**options) -> list[tuple]:
        actual_rows = read_token_files(spark, path, **options).collect()
        return sorted((*row[:3], ids_in(row.token_ids)) for row in actual_rows)

    assert read_documents() == expected
    assert read_documents(between=(50, 99)) == [
        row for row in expected if 50 <= row[0] <= 99
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, encoder)


def test_empty_input_writes_no_token_files(spark, tmp_path, encoder):
    assert (
        write_token_files(create_corpus_df(spark, []), str(tmp_path), encoder).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="not a whole token file"):
        TokenFileReader(pa.BufferReader(bytes(100)))
