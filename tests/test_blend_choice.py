"""Test file-based blend selection against a brute-force grid search over all homes."""

from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from hearthmark.plans import blend_choice, saved_predictions
from tests.brute_force import rmse
from tests.support import assert_same_rows, read_csv_files, to_pandas

HOME_KEY_COLUMNS = ["id", "fold", "sale_price"]


def score_all_blends(predictions_df: pd.DataFrame, baseline: str) -> list[dict]:
    wide_df = predictions_df.pivot(
        index=HOME_KEY_COLUMNS, columns="experiment", values="prediction_log"
    )
    wide_df = wide_df.dropna(subset=baseline)
    wide_df = wide_df.loc[:, wide_df.notna().mean() >= 0.8].dropna()
    homes_df = wide_df.index.to_frame()
    errors_df = wide_df.sub(np.log(homes_df["sale_price"]), axis=0)
    rows = []
    for blend_size, steps in ((1, 1), (2, 100), (3, 40)):
        candidates = product(range(steps + 1), repeat=blend_size)
        grid = np.array(
            [candidate for candidate in candidates if sum(candidate) == steps]
        )
        for members in combinations(sorted(errors_df), blend_size):
            blend_errors = errors_df[list(members)].to_numpy() @ grid.T / steps
            fold_masks = [
                (homes_df["fold"] == fold).to_numpy() for fold in set(homes_df["fold"])
            ]
            best_idx, *cross_fitted_indices = (
                np.sqrt(np.square(blend_errors[train_rows]).mean(axis=0))
                .round(12)
                .argmin()
                for train_rows in (slice(None), *(~mask for mask in fold_masks))
            )
            weights = [*(grid[best_idx] / steps).tolist(), None, None]
            held_out_errors = np.concatenate(
                [
                    blend_errors[mask, idx]
                    for mask, idx in zip(fold_masks, cross_fitted_indices)
                ]
            )
            rows.append(
                {
                    "members": "+".join(members),
                    **{f"weight_{n}": weights[n - 1] for n in (1, 2, 3)},
                    "homes": len(homes_df),
                    "oof_rmse": rmse(blend_errors[:, best_idx]),
                    "cross_fitted_rmse": rmse(held_out_errors),
                }
            )
    return rows


def test_blend_selection_from_files_matches_brute_force(spark, data_dir, tmp_path):
    actual_df = blend_choice.choose_blend_from_files(
        spark, data_dir, output_dir=str(tmp_path)
    )
    expected = score_all_blends(
        to_pandas(saved_predictions.read_usable_predictions(spark, data_dir)),
        "e11_lasso",
    )
    assert len(expected) > 7
    assert_same_rows(actual_df, expected)
    best_blend = min(expected, key=lambda row: round(row["cross_fitted_rmse"], 12))
    run_dir = tmp_path / "blend_choice/run-000001"
    assert (
        "+".join(read_csv_files(run_dir / "weights.csv")["experiment"])
        == best_blend["members"]
    )
    assert read_csv_files(run_dir / "metrics.csv")["rmse_log"][0] == pytest.approx(
        best_blend["oof_rmse"]
    )
    eligibility_df = read_csv_files(run_dir / "experiments.csv")
    assert eligibility_df["reason"].notna().equals(~eligibility_df["eligible"])
    assert not eligibility_df["eligible"].all()
