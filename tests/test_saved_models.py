"""Tests for scoring and explaining predictions with saved fold models."""

import math

import numpy as np
import pandas as pd
import pytest

from hearthmark.models.blend import ENSEMBLES, Blend
from hearthmark.plans import scoring
from hearthmark.runtime import DataError
from hearthmark.schema import SOLD_COLUMN_TYPES, TABLE_SCHEMAS
from tests import brute_force, made_up
from tests.support import assert_same_rows, read_csv_files, read_rows

TABLES = "made_up,sf0.001"
REFERENCE_SCORERS = {
    "linear": brute_force.score_linear,
    "tree": brute_force.score_trees,
    "network": brute_force.score_network,
}


def compute_reference_predictions(data_dir: str, kind: str) -> pd.DataFrame:
    homes = brute_force.read_homes(data_dir, "homes_unpriced")
    fold_predictions = [
        REFERENCE_SCORERS[kind](model, homes)
        for model in read_rows(data_dir, f"{kind}_checkpoints")
    ]
    return homes[["id"]].assign(prediction_log=np.mean(fold_predictions, axis=0))


def compute_contributions(data_dir: str, kind: str, explain) -> pd.DataFrame:
    models_by_fold = {
        row["fold"]: row for row in read_rows(data_dir, f"{kind}_checkpoints")
    }
    fold_pdfs = []
    for fold, training, validation in brute_force.split_by_fold(
        brute_force.read_development_set(data_dir)
    ):
        contributions, base_value = explain(models_by_fold[fold], training, validation)
        long_pdf = contributions.assign(id=validation["id"]).melt(
            "id", var_name="feature", value_name="contribution"
        )
        fold_pdfs.append(long_pdf.assign(fold=fold, base_value=base_value))
    return pd.concat(fold_pdfs)[["id", "feature", "fold", "contribution", "base_value"]]


@pytest.mark.parametrize("kind", REFERENCE_SCORERS)
def test_ensemble_averages_fold_predictions(spark, data_dir, kind):
    expected = compute_reference_predictions(data_dir, kind).assign(
        prediction_price=lambda pdf: np.exp(pdf["prediction_log"])
    )
    assert_same_rows(
        getattr(scoring, f"score_{kind}_ensemble")(spark, data_dir), expected
    )


def test_blend_predictions_are_published_and_replaced_on_rerun(
    spark, data_dir, tmp_path
):
    log_predictions = {
        f"{kind}_log": compute_reference_predictions(data_dir, kind)["prediction_log"]
        for kind in REFERENCE_SCORERS
    }
    prices = np.exp(np.dot([0.4, 0.275, 0.325], list(log_predictions.values())))
    expected = compute_reference_predictions(data_dir, "tree")[["id"]].assign(
        **log_predictions, sale_price=prices
    )
    scoring.score_saved_blend(
        spark, data_dir, None, {"linear": 1, "tree": 0, "network": 0}, str(tmp_path)
    )
    assert_same_rows(
        scoring.score_saved_blend(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    assert_same_rows(
        scoring.read_submission(spark, str(tmp_path)), expected[["id", "sale_price"]]
    )
    summary = read_csv_files(tmp_path / "prices/run-000002/summary.csv")
    assert_same_rows(
        summary, [{"homes": len(prices), "mean_price": float(prices.mean())}]
    )


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {"linear": 1.0},
        {"linear": 0.5, "tree": 0.25, "forest": 0.25},
        {"linear": 0.5, "tree": 0.5, "network": 0.5},
        {"linear": 1.5, "tree": -0.5, "network": 0},
        {"linear": 1, "tree": math.nan, "network": 0},
    ],
)
def test_rejects_invalid_weights(spark, made_up_dir, weights):
    with pytest.raises(ValueError, match="eights"):
        scoring.score_saved_blend(spark, made_up_dir, weights=weights)


def test_components_must_have_the_same_folds(spark, made_up_dir):
    components = {
        kind: ENSEMBLES[kind].load(spark, made_up_dir) for kind in ("linear", "tree")
    }
    del components["tree"].models[2]
    with pytest.raises(DataError, match="different folds"):
        Blend(components, {"linear": 0.5, "tree": 0.5})


def test_scoring_raises_on_invalid_models_or_inputs(spark, made_up_dir, tmp_path):
    spark.createDataFrame([], TABLE_SCHEMAS["tree_checkpoints"]).write.parquet(
        f"{tmp_path}/tree_checkpoints.parquet"
    )
    invalid_dir = made_up.write_tables(
        tmp_path,
        linear_checkpoints=[
            made_up.make_linear_checkpoint(1) | {"intercept": math.inf}
        ],
        homes_unpriced=[
            row | {"lot_area": -1} for row in made_up.make_unpriced_homes(3)
        ],
    )
    with pytest.raises(DataError, match="no fold models"):
        scoring.score_tree_ensemble(spark, made_up_dir, invalid_dir)
    with pytest.raises(Exception, match="not finite"):
        scoring.score_linear_ensemble(spark, made_up_dir, invalid_dir).collect()
    for score in (scoring.score_linear_ensemble, scoring.score_network_ensemble):
        with pytest.raises(Exception, match="lot_area is negative"):
            score(spark, invalid_dir, made_up_dir).collect()


def test_blend_is_evaluated_on_deduplicated_deliveries(spark, made_up_dir, tmp_path):
    # Synthetic lines cover a correction, a duplicate, a truncated line, a negative area and a null year.
    csv_lines = [",".join(SOLD_COLUMN_TYPES), made_up.csv_line(1, sale_price="5")]
    csv_lines += [
        *map(made_up.csv_line, range(1, 20)),
        "2,cut",
        made_up.csv_line(3, lot_area="-1"),
    ]
    csv_lines.append(made_up.csv_line(20, yr_sold="NA"))
    records = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "exported_at": made_up.START_TIME,
            "line_text": text,
        }
        for line_no, text in enumerate(csv_lines, 1)
    ]
    sold = [
        made_up.make_home(n) | {"misc_feature": "Hut"} for n in range(1, 21) if n != 3
    ]
    sold[-1]["yr_sold"] = None
    sold = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in sold
    ]
    work_dir = made_up.write_tables(
        tmp_path, home_csv_lines=records + records[:5], homes_sold=sold
    )
    homes = brute_force.read_homes(work_dir)
    log_predictions = {
        kind: np.mean(
            [score(m, homes) for m in read_rows(made_up_dir, f"{kind}_checkpoints")], 0
        )
        for kind, score in REFERENCE_SCORERS.items()
    }
    errors = pd.DataFrame(log_predictions).sub(np.log(homes["sale_price"]), axis=0)
    errors["blend"] = errors @ [0.4, 0.275, 0.325]
    errors_by_year = {
        f"year_{year:.0f}": group for year, group in errors.groupby(homes["yr_sold"])
    }
    expected = [
        {
            "scope": scope,
            "component": name,
            "homes": len(scope_errors),
            "rmse_log": brute_force.rmse(scope_errors[name]),
            "mae_log": float(scope_errors[name].abs().mean()),
            "bias_log": float(scope_errors[name].mean()),
            "place": rank,
        }
        for scope, scope_errors in (errors_by_year | {"all": errors}).items()
        for rank, name in enumerate(
            scope_errors.apply(brute_force.rmse).sort_values().index, 1
        )
    ]
    actual = scoring.evaluate_blend_on_deliveries(
        spark, work_dir, made_up_dir, output_dir=work_dir
    )
    assert_same_rows(actual, expected)
    run_dir = tmp_path / "delivery_evaluation/run-000001"
    assert read_csv_files(run_dir / "unscorable")["reason"].tolist() == [
        "lot_area is negative"
    ]
    assert read_csv_files(run_dir / "rejected")["line_text"].tolist() == ["2,cut"]
    assert read_csv_files(run_dir / "errors")["abs_error_log"].is_monotonic_decreasing
