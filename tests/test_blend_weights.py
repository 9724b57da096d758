"""Test exact blend weight optimization and error handling for insufficient data."""

import numpy as np
import pytest

from hearthmark.operators.weight_search import solve_optimal_weights
from hearthmark.plans import blend_selection, saved_predictions_sql
from hearthmark.runtime import DataError
from tests import brute_force, made_up
from tests.support import read_rows, run_sql, to_pandas


def assert_optimal(errors: np.ndarray, weights: np.ndarray) -> None:
    """Assert that the weights lie on the simplex and minimize the squared error.

    The problem is convex, so it is enough that no shift towards a component reduces the error.
    """
    blend_errors = errors @ weights
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert (blend_errors @ errors >= blend_errors @ blend_errors - 1e-9).all()


def test_weights_are_optimal_for_saved_experiments(spark, data_dir):
    experiments = blend_selection.CANDIDATES
    sql = f"""{saved_predictions_sql.WITH_USABLE}
        SELECT list(error_log ORDER BY experiment) AS errors FROM oof WHERE experiment IN {experiments}
        GROUP BY id, fold, sale_price HAVING count(*) = {len(experiments)}"""
    errors = np.array([row["errors"] for row in run_sql(data_dir, sql)])
    weights_df = to_pandas(
        blend_selection.optimal_blend_weights(spark, data_dir)
    ).sort_values("experiment")
    assert_optimal(errors, weights_df["weight"].to_numpy())
    assert (weights_df["homes"] == len(errors)).all()
    assert np.allclose(weights_df["own_rmse"], list(map(brute_force.rmse, errors.T)))
    assert np.allclose(
        weights_df["blend_rmse"], brute_force.rmse(errors @ weights_df["weight"])
    )


@pytest.mark.parametrize("seed", range(30))
def test_weights_are_optimal_with_duplicate_and_zero_error_components(seed):
    rng = np.random.default_rng(seed)
    errors = rng.normal(size=(rng.integers(2, 40), 8)) @ (rng.normal(size=(8, 8)) + 1)
    errors[:, 1], errors[:, 2] = errors[:, 0], errors[:, 2] * (seed % 5 > 0)
    assert_optimal(errors, solve_optimal_weights(errors.T @ errors))


def test_blending_raises_on_insufficient_data(spark, made_up_dir, tmp_path):
    with pytest.raises(DataError, match=r"without rows \(lost\)"):
        blend_selection.blend_saved_oof(
            spark, made_up_dir, {"e11_lasso": 0.5, "lost": 0.5}
        )
    with pytest.raises(DataError, match="share no home"):
        blend_selection.optimal_blend_weights(
            spark, made_up_dir, ["e11_lasso", "unusable"]
        )
    single_fold_rows = [
        row for row in read_rows(made_up_dir, "saved_oof") if row["fold"] == 1
    ]
    with pytest.raises(DataError, match="two folds"):
        blend_selection.cross_fitted_pair_weights(
            spark, made_up.write_tables(tmp_path, saved_oof=single_fold_rows)
        )
