"""Small test cases with hand-computed results, and constant columns spanning multiple files."""

import json
import math
from datetime import timedelta

import pytest

from hearthmark.plans import blend_selection, exploration, saved_predictions, tuning
from hearthmark.runtime import DataError
from tests import made_up
from tests.support import to_records


def predicted(
    experiment: str, home_id: int, price: int, predicted_price: float, fold: int = 1
) -> dict:
    return {
        "experiment": experiment,
        "id": home_id,
        "neighborhood": "A",
        "sale_price": price,
        "fold": fold,
        "actual_log": math.log(price),
        "prediction_log": math.log(predicted_price),
    }


def make_trial_record(
    trial_no: int, state: str, minute: int = 0, score: float = 0.5, **params
) -> dict:
    return {
        "study": "s",
        "trial_no": trial_no,
        "trial_state": state,
        "logged_at": made_up.START_TIME + timedelta(minutes=minute),
        "budget": 6,
        "settings_json": "{}",
        "params_json": json.dumps(params),
        "fold_scores": [score],
    }


def write_homes_in_four_files(data_dir, **overrides) -> str:
    for part in range(4):
        homes = [
            made_up.make_home(49 * part + offset) | overrides for offset in range(49)
        ]
        made_up.write_file(data_dir / f"homes_sold.parquet/{part}.parquet", homes)
    return str(data_dir)


def test_correlation_is_null_for_constant_feature(uncoalesced, tmp_path):
    actual = exploration.numeric_target_correlation(
        uncoalesced, write_homes_in_four_files(tmp_path)
    )
    null_correlation_features = {
        row.feature for row in actual.collect() if row.correlation is None
    }
    assert null_correlation_features == {"kitchen_abv_gr", "three_ssn_porch"}


def test_correlation_and_eta_squared_are_null_for_constant_target(
    uncoalesced, tmp_path
):
    input_dir = write_homes_in_four_files(tmp_path, sale_price=212_000)
    numeric_rows = exploration.numeric_target_correlation(
        uncoalesced, input_dir
    ).collect()
    categorical_rows = exploration.category_eta_squared(
        uncoalesced, input_dir
    ).collect()
    assert [row.correlation for row in numeric_rows] == [None] * 35
    assert [row.eta_squared for row in categorical_rows] == [None] * 44


def test_r2_is_null_for_constant_target(uncoalesced, tmp_path):
    rows = [
        predicted(f"e{size}", n, 212_000, 2e5)
        for size in range(150, 250)
        for n in range(size)
    ]
    input_dir = made_up.write_tables(tmp_path, saved_oof=rows, saved_holdout=rows)
    actual = saved_predictions.regression_metrics(uncoalesced, input_dir).collect()
    assert [row.r2 for row in actual] == [None] * 200


def test_regression_metrics_match_hand_computed_values(spark, tmp_path):
    rows = [predicted("e", 1, 100, 200), predicted("e", 2, 400, 200)]
    input_dir = made_up.write_tables(tmp_path, saved_oof=rows, saved_holdout=rows[:1])
    actual = saved_predictions.regression_metrics(spark, input_dir).filter(
        "side = 'oof'"
    )
    assert to_records(actual.drop("experiment", "side"))[0] == pytest.approx(
        {
            "homes": 2,
            "rmse_log": math.log(2),
            "mae": 150,
            "mse": 25_000,
            "rmse": math.sqrt(25_000),
            "r2": 1 - 25_000 / 22_500,
            "mape_pct": 75,
            "smape_pct": 200 / 3,
            "wape_pct": 60,
        }
    )


def test_holdout_metrics_raise_on_missing_experiment(spark, made_up_dir):
    with pytest.raises(DataError, match="without rows"):
        blend_selection.blend_holdout_metrics(
            spark, made_up_dir, {"e11_lasso": 0.5, "typo": 0.5}
        )


def test_split_audit_counts_each_violation_type(spark, tmp_path):
    oof = [
        predicted("e", home_id, 9, 9, fold)
        for home_id, fold in ((1, 1), (2, 1), (2, 2), (77, 2))
    ]
    holdout = [predicted("e", 1, 9, 9), predicted("e", 3, 9, 9)]
    sold = [made_up.make_home(home_id) for home_id in range(1, 6)]
    input_dir = made_up.write_tables(
        tmp_path, saved_oof=oof, saved_holdout=holdout, homes_sold=sold
    )
    assert to_records(
        saved_predictions.saved_split_audit(spark, input_dir, folds=2)
    ) == [
        {
            "experiment": "e",
            "oof_ids": 3,
            "holdout_ids": 2,
            "leaked_ids": 1,
            "unknown_ids": 1,
            "uncovered_ids": 2,
            "multi_fold_ids": 1,
            "folds_complete": True,
        }
    ]


def test_alignment_audit_counts_each_violation_type(spark, tmp_path):
    rows = [predicted("base", home_id, 9, 9) for home_id in range(1, 8)]
    rows += [
        predicted("e", 1, 9, 9),
        predicted("e", 1, 9, 8),
        predicted("e", 2, 9, math.inf),
    ]
    rows += [
        predicted("e", 3, 9, 9, fold=2),
        predicted("e", 4, 8, 9),
        predicted("e", 99, 9, 9),
    ]
    rows += [predicted("e", 5, 9, 9) | {"actual_log": 1.0}]
    input_dir = made_up.write_tables(tmp_path, saved_oof=rows)
    baseline, candidate = to_records(
        saved_predictions.oof_alignment_audit(spark, input_dir, "base").sort(1)
    )
    assert baseline["aligned"] and candidate == {
        "experiment": "e",
        "saved_rows": 7,
        "repeated_ids": 1,
        "non_finite_ids": 1,
        "bad_log_ids": 1,
        "missing_ids": 2,
        "extra_ids": 1,
        "fold_mismatch_ids": 1,
        "price_mismatch_ids": 1,
        "aligned": False,
    }


def test_only_complete_and_pruned_trials_count_towards_the_budget(spark, tmp_path):
    log = [
        make_trial_record(0, "RUNNING"),
        make_trial_record(0, "COMPLETE", 1),
        make_trial_record(1, "PRUNED"),
        make_trial_record(2, "FAIL"),
    ]
    log += [make_trial_record(4, "COMPLETE"), make_trial_record(4, "RUNNING", 1)]
    plan = tuning.study_resume_plan(
        spark, made_up.write_tables(tmp_path, trial_log=log)
    )
    assert plan.collect() == [("s", 4, 2, 6, "resume", 4, 5)]


def test_parameter_that_determines_score_explains_all_variance(spark, tmp_path):
    log = [
        make_trial_record(n, "COMPLETE", score=0.1 + n % 2, depth=n % 2, seed=n // 2)
        for n in range(4)
    ]
    effects = tuning.search_parameter_effects(
        spark, made_up.write_tables(tmp_path, trial_log=log)
    )
    explained_variance = dict(effects.select("parameter", "explained").collect())
    assert explained_variance == pytest.approx({"depth": 1, "seed": 0})
