"""Test training history parsing and early stopping against a pure-Python reference."""

import json
import math

import pytest

from hearthmark.plans import tuning
from tests.support import assert_same_rows, read_csv_files, read_rows


def is_number(value) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


def iter_valid_folds(data_dir: str):
    for row in read_rows(data_dir, "training_histories"):
        try:
            history = json.loads(row["history_json"])
            entries = [entry for entry in history["folds"] if isinstance(entry, dict)]
        except (TypeError, KeyError, ValueError):
            continue
        for entry in entries:
            fold, *curves = (
                entry.get(name) for name in ("fold", "train_rmse", "validation_rmse")
            )
            if (
                is_number(fold)
                and fold == int(fold)
                and [other.get("fold") for other in entries].count(fold) == 1
                and all(
                    isinstance(c, list) and c and all(map(is_number, c)) for c in curves
                )
                and len(curves[0]) == len(curves[1])
            ):
                points = [
                    {"train_rmse": float(t), "validation_rmse": float(v)}
                    for t, v in zip(*curves)
                ]
                yield {
                    "experiment": row["experiment"],
                    "fold": int(fold),
                }, history, points


def test_flattens_learning_curves_and_reports_invalid_histories(
    spark, data_dir, tmp_path
):
    expected = [
        key | {"step": step, "learner": history.get("model")} | point
        for key, history, points in iter_valid_folds(data_dir)
        for step, point in enumerate(points, 1)
    ]
    assert_same_rows(
        tuning.learning_curve_table(spark, data_dir, str(tmp_path)), expected
    )
    all_experiments, valid_experiments = (
        {r["experiment"] for r in rows}
        for rows in (read_rows(data_dir, "training_histories"), expected)
    )
    invalid_df = read_csv_files(tmp_path / "histories/run-000001/faulty")
    assert set(invalid_df["experiment"]) == all_experiments - valid_experiments


def test_replays_early_stopping(spark, data_dir):
    expected = []
    for key, history, points in iter_valid_folds(data_dir):
        params = history.get("parameters", {})
        scores = [p["validation_rmse"] for p in points]
        best_step = 1
        for step, score in enumerate(scores, 1):
            if score < scores[best_step - 1] - params.get("min_delta", 0):
                best_step = step
            if stopped_early := step - best_step == params.get("early_stopping_rounds"):
                break
        expected.append(
            key
            | {
                "best_step": best_step,
                "steps_run": step,
                "stopped_early": stopped_early,
            }
            | points[best_step - 1]
        )
    assert_same_rows(tuning.best_step_per_fold(spark, data_dir), expected)
