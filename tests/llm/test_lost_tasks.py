"""Tests that task failures during writes do not affect the output files. All rows are synthetic."""

import os
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from hearthmark.llm import token_files, warc
from hearthmark.llm.batches import lengths_to_offsets
from hearthmark.llm.files import created
from hearthmark.llm.queries import WORD_TOKENIZER
from hearthmark.llm.tokenizing import TextEncoder
from hearthmark.session import build_session
from tests.llm.support import create_corpus_df, generate_text, tokenizer_path

TEXTS = [generate_text(seed, 100) for seed in range(40)]


def write_with_dying_workers(folder: Path) -> tuple[list[tuple], list[tuple]]:
    """Round-trip token and WARC files, crashing each task's first attempt during its second file."""

    @contextmanager
    def create_with_injected_crash(target: str, name: str):
        with created(target, name) as stream:
            yield stream
            if TaskContext.get().attemptNumber() == 0 and "-000001." in name:
                os._exit(1)

    token_files.created = warc.created = create_with_injected_crash
    token_files.STEP_BYTES = 1000
    spark = build_session(
        {"spark.master": "local[2,2]", "spark.checkpoint.dir": str(folder)}
    )
    with spark:
        spark.sparkContext.setLogLevel("OFF")
        docs_df = create_corpus_df(spark, enumerate(TEXTS))
        tokens_dir = f"{folder}/tokens"
        crawl_dir = f"{folder}/crawl"
        encoder = TextEncoder(tokenizer_path(WORD_TOKENIZER), end_id=2)
        token_files.write_token_files(docs_df, tokens_dir, encoder, file_tokens=1000)
        pages_df = docs_df.selectExpr(
            "doc_id AS page_id", "'http://example.com' AS url", "text AS html"
        )
        warc.write_archives(pages_df, crawl_dir, archive_bytes=2000)
        tokens_df = token_files.read_token_files(spark, tokens_dir).select(
            "doc_id", "start", "token_ids"
        )
        payloads_df = warc.read_archives(spark, crawl_dir).selectExpr(
            "page_id", "string(payload)"
        )
        return sorted(map(tuple, tokens_df.collect())), sorted(
            map(tuple, payloads_df.collect())
        )


def test_task_retries_write_each_document_and_page_exactly_once(tmp_path):
    # Enabling task retries requires a separate Spark session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        token_rows, payload_rows = pool.submit(
            write_with_dying_workers, tmp_path
        ).result()
    assert {path.parent.name for path in tmp_path.glob("*/_attempt-*")} == {
        "tokens",
        "crawl",
    }
    tokens = TextEncoder(tokenizer_path(WORD_TOKENIZER), end_id=2).encode(
        pa.array(TEXTS)
    )
    expected_token_ids = tokens.to_arrow().to_pylist()
    assert token_rows == list(
        zip(range(len(TEXTS)), lengths_to_offsets(tokens.lengths), expected_token_ids)
    )
    assert payload_rows == list(enumerate(TEXTS))


def test_failed_write_preserves_existing_file_and_leaves_no_partial_output(tmp_path):
    with created(tmp_path.as_uri(), "part") as stream:
        stream.write(b"whole")
    with pytest.raises(OSError, match="lost"), created(
        tmp_path.as_uri(), "part"
    ) as stream:
        stream.write(b"half")
        raise OSError("The input was lost.")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "part": b"whole"
    }
