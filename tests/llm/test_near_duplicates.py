import random

import numpy as np
import pytest

from hearthmark.llm import open_buckets
from hearthmark.llm.components import connected_components
from hearthmark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hearthmark.llm.setsketch import JointEstimate, SetSketch
from hearthmark.llm.shingles import ShingleSimilarity
from hearthmark.runtime import create_small_df
from hearthmark.sources.folders import ScratchSpace
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def random_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def generate_edited_copies(seed: int, num_copies: int) -> list[str]:
    """Generate successively edited copies of a text, with similarities above and below the threshold."""
    rng = random.Random(seed)
    versions = [words(seed, 110)]
    while len(versions) < num_copies:
        version = list(rng.choice(versions[: len(versions) // 8 + 1]))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(version))
            version[position : position + rng.randint(0, 3)] = ["edit"] * rng.randint(
                0, 1
            )
        versions.append(version)
    rng.shuffle(versions)
    return [" ".join(version) for version in versions]


def test_union_sketch_equals_elementwise_max_of_subset_sketches():
    sketch = SetSketch()
    elements = random_hashes(0, 70_000)
    subset_sketches = [
        sketch.of(subset) for subset in np.split(elements, [1, 40, 3000])
    ]
    assert np.array_equal(np.maximum.reduce(subset_sketches), sketch.of(elements))


@pytest.mark.parametrize(
    "sizes", [(0, 170, 30), (15, 170, 15), (50, 100, 50), (1, 17, 2)]
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(sizes):
    only_left, common, only_right = sizes
    similarity, trials = common / sum(sizes), 200
    unions = [random_hashes(seed, sum(sizes)) for seed in range(trials)]
    left = np.array([SetSketch().of(union[: only_left + common]) for union in unions])
    right = np.array([SetSketch().of(union[only_left:]) for union in unions])
    estimate = JointEstimate(
        left,
        np.full(trials, only_left + common),
        right,
        np.full(trials, common + only_right),
    )
    assert similarity - 0.005 < (left == right).mean() < similarity + 0.03
    assert abs(estimate.similarity.mean() - similarity) < 0.01
    assert estimate.similarity.std() < 0.04
    assert estimate.may_reach(0.85).mean() == (similarity >= 0.85)


def test_selects_widest_lsh_band_within_false_negative_rate():
    assert SetSketch().band_width(0.85, 1e-5) == 7
    assert SetSketch().band_width(0.8, 1e-5) == 6


def test_finds_connected_components_in_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (7000, 7000),
    ]
    with ScratchSpace(spark) as scratch:
        components = connected_components(
            create_small_df(spark, edges, "a long, b long"), scratch
        ).collect()
    expected = dict.fromkeys(path, min(path)) | dict.fromkeys(
        [500, *range(200, 260)], 200
    )
    assert sorted(components) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_handles_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    base_words = [f"w{n}" for n in range(24)]
    long_doc_words = words(2, 80_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "x " * 9,
        "X\n" * 30,
        " ".join(base_words),
        " ".join(base_words[:21]),
        " ".join(base_words[4:]),
        " ".join(long_doc_words),
        " ".join(long_doc_words[5000:]),
    ]
    duplicate_id_rows = [
        (90, generate_text(3)),
        (90, generate_text(4)),
        (91, generate_text(3)),
        (92, generate_text(4)),
        (92, generate_text(4)),
    ]
    rows = [*enumerate(texts), *duplicate_id_rows, (None, "one")]
    docs_df = with_clashing_columns(create_corpus_df(spark, rows))
    expected = brute_force.find_near_duplicates(rows, 85)
    assert [row["component_id"] for row in expected[23:28]] == [23, 23, 25, 26, 26]
    assert_same_rows(
        near_duplicate_groups(docs_df, resemblance=ShingleSimilarity(85)), expected
    )


@pytest.mark.parametrize(
    "percent, block_weight", [(85, 4_000), (80, open_buckets.BLOCK_WEIGHT)]
)
def test_finds_all_near_duplicates_in_large_buckets(
    uncoalesced, monkeypatch, percent, block_weight
):
    monkeypatch.setattr(open_buckets, "BLOCK_WEIGHT", block_weight)
    monkeypatch.setattr("hearthmark.llm.documents.BROADCAST_ROWS", 0)
    rows = list(
        enumerate([*generate_edited_copies(percent, 250), *[generate_text(5)] * 100])
    )
    expected = brute_force.find_near_duplicates(rows, percent)
    assert 20 < sum(row["kept"] for row in expected) < 200
    groups_df = near_duplicate_groups(
        create_corpus_df(uncoalesced, rows), resemblance=ShingleSimilarity(percent)
    )
    assert_same_rows(groups_df, expected)


def test_deduplication_keeps_smallest_id_per_group_with_all_columns(spark):
    docs_df = with_clashing_columns(
        create_corpus_df(
            spark, [(5, generate_text(1)), (2, generate_text(1, 58)), (9, None)]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 9]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).count() == 0
