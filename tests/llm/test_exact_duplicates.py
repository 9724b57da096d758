import hashlib

import pytest
from pyspark.sql import functions as F

from hearthmark.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.brute_force import lower_ascii
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    uses_python_worker,
    with_clashing_columns,
)
from tests.support import assert_same_rows, to_records

LONG_TEXT = generate_text(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "ONE",
    "Éa",
    "éa",
    "ÉA",
    LONG_TEXT,
    LONG_TEXT.upper(),
    f"{LONG_TEXT}.",
    *["hot"] * 60,
]
ROWS = [*enumerate(TEXTS), (3, "one"), (3, "same id"), (500, "twice"), (500, "twice")]


def expected_groups(rows: list[tuple]) -> list[dict]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(lower_ascii(text), []).append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": max(ids),
            "group_size": len(ids),
            "kept": doc_id == max(ids),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("salts", [None, 2])
def test_assigns_duplicate_groups_regardless_of_salt_count(spark, salts):
    docs_df = with_clashing_columns(
        create_corpus_df(spark, [*ROWS, (None, "one")], partitions=5)
    )
    assert_same_rows(
        exact_duplicate_groups(docs_df, salts=salts), expected_groups(ROWS)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.lit("same"))
    monkeypatch.setattr(F, "xxhash64", lambda text: F.lit(0))
    groups_df = exact_duplicate_groups(
        create_corpus_df(spark, enumerate(["a", "b", "A", "c"]))
    )
    assert sorted(groups_df.select("doc_id", "keep_id").collect()) == [
        (0, 2),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_deduplication_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = with_clashing_columns(create_corpus_df(spark, [*ROWS, (None, "no id")]))
    deduped_df = drop_exact_duplicates(docs_df)
    expected_by_text = {
        lower_ascii(text): (doc_id, text) for doc_id, text in sorted(ROWS)
    }
    rows = to_records(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes and not uses_python_worker(deduped_df)
    assert sorted((row["doc_id"], row["text"]) for row in rows) == sorted(
        expected_by_text.values()
    )
    assert all(row["winner"] == [("own", "winner")] and row["a.b"] == 7 for row in rows)


def test_supports_custom_column_names(spark):
    docs_df = create_corpus_df(spark, [(1, "x"), (2, "X")]).toDF("text", "doc_id")
    assert drop_exact_duplicates(docs_df, "text", "doc_id").collect() == [(2, "X")]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicate_groups(create_corpus_df(spark, [])).count() == 0
    assert drop_exact_duplicates(create_corpus_df(spark, [])).count() == 0
