"""End-to-end tests for the corpus queries and pipeline on the full input tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from hearthmark.llm import queries, queries_sql
from hearthmark.runtime import checkpoint_dataframe
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, tokenizer_path
from tests.support import assert_same_rows, to_records, read_rows

TABLES = "sf0.01"


def read_texts(
    data_dir: str, table: str = "documents", id_col: str = "doc_id"
) -> list[tuple]:
    return sorted(
        (row[id_col], row["text"] or "") for row in read_rows(data_dir, table)
    )


def token_ids(data_dir: str, end_id: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc_id, text in read_texts(data_dir)
    }


def test_exact_duplicates(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = pa.table(connection.sql(queries_sql.EXACT_DUPLICATES)).to_pylist()
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)


def test_near_duplicates(spark, data_dir):
    expected = brute_force.find_near_duplicates(read_texts(data_dir), 85)
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_quality_scores_on_held_out_labels(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_texts(data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.85


def test_archived_pages(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(read_rows(data_dir, "pages"), key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": brute_force.base32_sha1(payload),
                "record_type": (
                    "revisit" if payload in first_id_by_payload else "response"
                ),
                "refers_to": first_id_by_payload.get(payload),
            }
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_same_rows(
        queries.archived_pages(spark, data_dir).select(*expected[0]), expected
    )


def test_token_counts(spark, data_dir):
    tokenizer = SentencePieceProcessor(tokenizer_path(queries.PIECE_MODEL))
    counts = (
        queries.token_counts(spark, data_dir).select("doc_id", "n_tokens").collect()
    )
    assert sorted(counts) == [
        (doc_id, len(tokenizer.encode(text))) for doc_id, text in read_texts(data_dir)
    ]


def test_stored_token_ids(spark, data_dir):
    offset, expected = 0, []
    for doc_id, ids in token_ids(data_dir, end_id=2).items():
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.stored_token_ids(spark, data_dir).collect()) == expected


def test_benchmark_overlap(spark, data_dir):
    items = read_texts(data_dir, "benchmark", "item_id")
    expected = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            len(row["item_ids"]),
            hashlib.sha256(",".join(row["item_ids"]).encode()).hexdigest(),
            row["contaminated"],
        )
        for row in brute_force.find_contamination(read_texts(data_dir), items, 10)
    ]
    assert sorted(queries.benchmark_overlap(spark, data_dir).collect()) == expected


def test_packed_pieces(spark, data_dir):
    tokens_by_doc = token_ids(data_dir, end_id=1)
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(queries.packed_pieces(spark, data_dir).collect()):
        assert chunk.start == doc_lengths[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * (len(sequence_lengths) - 1)


def test_each_stage_filters_previous_stage_output(spark, data_dir):
    docs_df, stage_outputs = queries.read_corpus_table(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = checkpoint_dataframe(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(
            sorted((row.doc_id, row.text or "") for row in docs_df.collect())
        )
    quality_filtered, exact_deduped, near_deduped, decontaminated = stage_outputs

    accepted_rows = (
        queries.quality_scores(spark, data_dir).filter("predicted = 1").collect()
    )
    assert [doc_id for doc_id, _ in quality_filtered] == sorted(
        row.doc_id for row in accepted_rows
    )
    assert exact_deduped == sorted(
        {brute_force.lower_ascii(row[1]): row for row in quality_filtered}.values()
    )
    groups = brute_force.find_near_duplicates(exact_deduped, 80)
    assert near_deduped == [
        row for row, group in zip(exact_deduped, groups) if group["kept"]
    ]
    report = brute_force.find_contamination(
        near_deduped, read_texts(data_dir, "benchmark", "item_id"), 10
    )
    assert decontaminated == [
        row
        for row, report_row in zip(near_deduped, report)
        if not report_row["contaminated"]
    ]
    assert (
        len(read_texts(data_dir))
        > len(quality_filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path, is_empty):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        generate_text(1, 49_000),
        generate_text(2),
        f"x {generate_text(3, 10)} y",
    ]
    rows = [*enumerate(texts), (12, generate_text(2)), (None, "no id")]
    tables = {
        "documents": [
            {"score": 1, "doc_id": doc_id, "text": text, "salt": "x"}
            for doc_id, text in rows
        ],
        "labels": [{"doc_id": 12, "quality": 1}],
        "benchmark": [{"item_id": 1, "text": generate_text(3, 12)}],
    }
    for name, records in tables.items():
        table = pa.Table.from_pylist(records)
        pq.write_table(table[:0] if is_empty else table, tmp_path / f"{name}.parquet")
    packed_doc_ids = {
        row["doc_id"] for row in to_records(corpus_pipeline.run(spark, str(tmp_path)))
    }
    assert packed_doc_ids == (set() if is_empty else {*range(1, 11), 12})
