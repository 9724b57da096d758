import numpy as np
import pytest

from hearthmark.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_isotonic_curve,
    score_quality,
    train_quality_model,
)
from hearthmark.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_clashing_columns,
    words,
)


def generate_corrupted_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic, deliberately corrupted text."""
    base_words = words(seed, num_words)
    variants = [
        " | ".join(base_words),
        "!! ".join(base_words).upper(),
        "### ".join(base_words),
        f"{base_words[0]} " * num_words,
    ]
    return variants[seed // 4 % len(variants)]


def generate_document_text(doc_id: int) -> str:
    return generate_text(doc_id, 120) if doc_id % 4 else generate_corrupted_text(doc_id)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    docs_df = create_corpus_df(
        spark,
        [
            *((n, generate_document_text(n)) for n in range(800)),
            (900, None),
            (None, "x"),
        ],
    )
    label_rows = [
        *((n, int(n % 4 > 0)) for n in range(800)),
        (1, 1),
        (2, None),
        (900, 1),
        (None, 0),
    ]
    return train_quality_model(
        with_clashing_columns(docs_df), create_labels_df(spark, label_rows)
    )


def test_classifies_unseen_texts_with_calibrated_scores(spark, model):
    docs_df = create_corpus_df(
        spark, [(n, generate_document_text(n)) for n in range(1000, 1400)]
    )
    rows = score_quality(docs_df, model).collect()
    labels = np.array([row.doc_id % 4 > 0 for row in rows])
    assert np.mean(labels == [row.predicted for row in rows]) > 0.97
    assert np.mean((labels - np.array([row.score for row in rows])) ** 2) < 0.03


def test_tail_of_long_text_affects_score(model):
    prefix = generate_text(1, 3000)
    scores = model.scores(
        [
            (prefix + tail).encode()
            for tail in (generate_text(2, 60_000), generate_corrupted_text(8, 60_000))
        ]
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]


def test_scores_edge_case_rows_and_preserves_schema_when_filtering(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_corrupted_text(0)),
        (51, generate_text(1)),
        (51, generate_text(1)),
        (None, generate_text(2)),
    ]
    docs_df = with_clashing_columns(create_corpus_df(spark, rows))
    scored_rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for score in scores.values()
    )
    assert scores[0] == scores[1] > 0.3 > scores[50]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_training_sample_respects_limits_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(QualityModel, "fit", lambda texts, labels: texts)
    rows = [(n, generate_document_text(n)) for n in range(50)]
    labels_df = create_labels_df(spark, [(n, 1) for n in range(50)])
    row_limited_sample = train_quality_model(
        create_corpus_df(spark, rows, 1), labels_df, sample_rows=20
    )
    byte_limited_sample = train_quality_model(
        create_corpus_df(spark, rows, 5), labels_df, sample_bytes=4000
    )
    assert (
        len(row_limited_sample) == 20 and 0 < sum(map(len, byte_limited_sample)) <= 4000
    )
    assert byte_limited_sample == row_limited_sample[: len(byte_limited_sample)]


def test_training_sample_excludes_oversized_texts_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(QualityModel, "fit", lambda texts, labels: texts)
    short_rows = [(n, generate_text(n, 10)) for n in range(20)]
    rows = [
        *short_rows,
        *[short_rows[0]] * 500,
        *((n, generate_text(n, 2000)) for n in range(20, 40)),
    ]
    labels_df = create_labels_df(spark, [(n, 1) for n in range(40)])
    sample = train_quality_model(
        create_corpus_df(spark, rows), labels_df, sample_bytes=4000
    )
    assert sorted(sample) == sorted(text.encode() for _, text in short_rows)


def test_handles_empty_input_and_single_class_training_data(spark):
    empty_model = train_quality_model(
        create_corpus_df(spark, []), create_labels_df(spark, [])
    )
    assert empty_model.scores([b"", b"text"]).tolist() == [0.5, 0.5]
    assert score_quality(create_corpus_df(spark, []), empty_model).count() == 0
    single_class_model = QualityModel.fit(
        [generate_text(n).encode() for n in range(3)], [True] * 3
    )
    assert single_class_model.scores(
        [b"", generate_corrupted_text(0).encode()]
    ) == pytest.approx([0.8, 0.8])


def test_isotonic_calibration_pools_ties_and_adjacent_violators():
    margins = np.array([0.0, 1, 1, 2, 3, 4])
    knots, probabilities = fit_isotonic_curve(
        margins, np.array([0, 1, 0, 1, 0, 1], bool)
    )
    assert np.interp(range(5), knots, probabilities) == pytest.approx(
        [0.2, 0.5, 0.5, 0.5, 0.8]
    )
