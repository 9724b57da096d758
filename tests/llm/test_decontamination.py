import random

import pytest

from hearthmark.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    summarise_matches,
)
from hearthmark.llm.positional_index import PositionalIndex
from hearthmark.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

PASSAGE = [f"w{n}" for n in range(14)]


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def test_handles_edge_case_documents_and_benchmark_items(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(PASSAGE[:9]),
        ", ".join(PASSAGE[2:12]).upper(),
        f"{generate_text(1, 100_000)} {'_'.join(PASSAGE)} x {' '.join(PASSAGE[4:])}",
        "école straße",
        "nameless item",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    passage = " ".join(PASSAGE)
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (1, "One!"),
        (2, None),
        (3, "?!"),
    ]
    items += [(4, "ÉCOLE"), (5, "two words"), (None, "nameless")]
    docs_df = with_clashing_columns(create_corpus_df(spark, rows))
    expected = brute_force.find_contamination(rows, items, 10)
    assert [row["n_hit"] for row in expected[10:15]] == [0, 10, 24, 0, 1]
    benchmark_df = with_clashing_columns(create_benchmark_df(spark, items))
    assert_same_rows(contamination_report(docs_df, benchmark_df), expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected_ids = [row["doc_id"] for row in expected if not row["contaminated"]]
    assert (
        clean_df.dtypes == docs_df.dtypes
        and sorted(row.doc_id for row in clean_df.collect()) == expected_ids
    )


@pytest.mark.parametrize("window, slop", [(5, 0), (5, 2), (1, 0)])
def test_matches_frequent_word_phrases_across_segments_and_blocks(
    spark, tmp_path, window, slop
):
    rng = random.Random(window + slop)

    def generate_rows(count: int, letters: str, lengths: range) -> list[tuple]:
        word_lists = (rng.choices(letters, k=rng.choice(lengths)) for _ in range(count))
        return list(enumerate(map(" ".join, word_lists)))

    rows = generate_rows(150, "aaabcd", range(30))
    items = generate_rows(12, "aabcde", range(3, 9))
    index = PositionalIndex.build(
        create_corpus_df(spark, rows), str(tmp_path / "index"), segment_bytes=200
    )
    matches_df = index.search(
        create_benchmark_df(spark, items), window=window, slop=slop, block_bytes=60
    )
    expected = brute_force.find_contamination(rows, items, window, slop)
    assert_same_rows(summarise_matches(index, matches_df), expected)


def test_match_spans_do_not_cross_document_boundaries(spark, tmp_path):
    rows = [(1, "x a b c d x a b"), (1, "c d a x b c")]
    index = PositionalIndex.build(
        create_corpus_df(spark, rows), str(tmp_path / "index")
    )

    def find_spans(slop: int) -> list[tuple]:
        matches_df = index.search(
            create_benchmark_df(spark, [(7, "a b c d")]), window=3, slop=slop
        )
        return sorted(matches_df.select("item_id", "first_word", "end_word").collect())

    assert find_spans(slop=0) == [("7", 1, 5)]
    assert find_spans(slop=1) == [("7", 1, 5), ("7", 2, 6)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination_report(
            create_corpus_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    report_df = contamination_report(
        create_corpus_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    )
    assert report_df.collect() == [(1, 1, 0, [], False)]
