"""Tests for secret scanning. All credentials are synthetic, generated with a seeded RNG."""

import random
import re
import string

import pytest

from hearthmark.llm.secret_features import longest_word_pattern, secret_features
from hearthmark.llm.secret_scan import (
    SecretModel,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from hearthmark.runtime import DataError, create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    uses_python_worker,
    with_clashing_columns,
    words,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
KINDS, SECRET_KINDS = 7, 2


def made_up_file(number: int) -> tuple[int, str, str]:
    """Generate a (doc_id, text, path) row containing one candidate secret.

    Each type of false positive differs from a secret in one respect.
    """
    rng = random.Random(number)
    alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
    random_value = "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
    name = rng.choice(["token", "apiKey", "DB_PASSWORD"])
    line, path = [
        (f'{name} = "{random_value}"', "app/main.py"),
        (f"{name}={random_value}", "deploy/.env"),
        (f'{name} = "{random_value}"', "tests/fixtures.py"),
        (f'{rng.choice(["commit", "checksum"])} = "{random_value}"', "app/main.py"),
        (f'{name} = "{"_".join(words(number, 5))}"', "app/main.py"),
        (f"{name}={'x' * len(random_value)}", "deploy/.env"),
        ("".join(words(number, 11)), "app/main.py"),
    ][number % KINDS]
    return (
        number,
        f"{generate_text(number, 9)} {line} {generate_text(-number, 9)}",
        path,
    )


def files(spark, rows):
    return create_small_df(
        spark, rows, "doc_id bigint, text string, file string"
    ).repartition(3)


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    candidates_df = find_candidates(
        files(spark, map(made_up_file, range(700))), path_col="file"
    )
    labelled_df = candidates_df.selectExpr(
        "*", f"doc_id % {KINDS} < {SECRET_KINDS} AS is_secret"
    )
    return train_secret_model(
        with_clashing_columns(labelled_df), sample_rows=600, trees=15
    )


def test_random_forest_rejects_false_positives_in_unseen_findings(spark, model):
    findings_df = scan_secrets(
        files(spark, map(made_up_file, range(700, 1050))), model, path_col="file"
    )
    rows = findings_df.collect()
    assert len(rows) == 350 and not uses_python_worker(findings_df)
    assert (
        sum(row.is_secret == (row.doc_id % KINDS < SECRET_KINDS) for row in rows) >= 345
    )


def test_handles_edge_case_rows_and_reports_offsets_in_long_texts(spark, model):
    _, text, _ = made_up_file(7)
    value = re.search('"(.*)"', text)[1]
    long_text = f"😀 é {text} {generate_text(1, 100_000)} {text}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, long_text), (20, long_text), (None, text)]
    findings = scan_secrets(
        with_clashing_columns(create_corpus_df(spark, rows)), model
    ).collect()
    secret_spans = [
        (row.doc_id, row.start, row.length) for row in findings if row.is_secret
    ]
    expected_locations = [
        (None, text.find(value)),
        (20, long_text.find(value)),
        (20, long_text.rfind(value)),
    ]
    assert sorted(secret_spans, key=lambda span: span[1]) == [
        (*location, len(value)) for location in expected_locations
    ]
    assert [row[:3] for row in findings if not row.is_secret] == [(9, 37, 300)]
    assert scan_secrets(create_corpus_df(spark, []), model).count() == 0


def test_candidates_include_surrounding_context(spark):
    text = "see http://example.com/a pwd: 'hunter2hunter' short=abc AAAAAAAAAAAAAAAAAAAAAA== end"
    candidates = sorted(
        find_candidates(create_corpus_df(spark, [(1, text)]))
        .drop("doc_id", "path")
        .collect()
    )
    assert candidates == [
        (31, "hunter2hunter", "see http://example.com/a pwd: '", "' short=abc "),
        (56, "A" * 22 + "==", "' short=abc ", " end"),
    ]


def test_extracts_features_from_finding(spark):
    row = "myLemon77_", "old sha, apiKey = '", "", "docs/a.env"
    finding_df = create_small_df(spark, [row], FINDINGS_SCHEMA)
    features = secret_features(["lemon", "lem"])
    feature_row = finding_df.select(
        [feature.alias(name) for name, feature in features.items()]
    ).first()
    assert {name: value for name, value in feature_row.asDict().items() if value} == {
        "length": 10,
        "digit_share": 0.2,
        "upper_share": 0.1,
        "symbol_share": 0.1,
        "class_changes": 0.5,
        "repeats": 0.1,
        "dictionary_coverage": 0.5,
        "settings_path": 1,
        "harmless_path": 1,
        "assigned": 1,
        "credential_nearest": 1,
        "credential_before": 1,
        "harmless_before": 1,
    }


def test_word_pattern_prefers_longest_match():
    pattern = longest_word_pattern(["car", "card", "cards", "cat"])
    assert re.findall(pattern, "cardcacatcards") == ["card", "cat", "cards"]


def test_training_requires_both_classes(spark):
    rows = [(None, None, None, None, True), ("a", "", "", "", None)]
    with pytest.raises(DataError, match="findings that are not"):
        train_secret_model(create_small_df(spark, rows, FINDINGS_SCHEMA))
