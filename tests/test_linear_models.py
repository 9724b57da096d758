"""Linear models fitted from aggregated Gram matrices match those fitted on the design matrix."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hearthmark.learners import linear_designs, linear_solvers
from hearthmark.learners.linear import ElasticNet, Lasso
from hearthmark.operators.fold_statistics import FoldPreprocessor, NumericStats
from hearthmark.operators.recipes import TARGET, Recipe
from hearthmark.plans import linear_studies
from hearthmark.plans.preparation import read_development
from hearthmark.schema import FEATURES, SELECTED_FEATURES
from tests import brute_force
from tests.brute_force import (
    cross_validate,
    read_development_set,
    split_by_fold,
    make_linear_learner,
)
from tests.support import assert_same_rows, to_pandas, measure_peak_memory_mb


def test_high_cardinality_design_has_exact_rank_and_minimum_norm_solution(spark):
    rng = np.random.default_rng(0)
    level_codes = np.append(np.arange(2100), rng.integers(0, 40, 900))
    homes = pd.DataFrame(
        {
            "id": np.arange(3000),
            "fold": np.where(np.arange(3000) < 2800, 2, 1),
            "sale_price": rng.integers(10**5, 10**6, 3000),
            "overall_qual": rng.normal(size=3000),
            # These two columns are derived from the level, making the design matrix rank-deficient.
            "year_built": level_codes % 7.0,
            "street": (level_codes % 3).astype(str),
            "misc_feature": level_codes.astype(str),
        }
    )
    recipe = Recipe(tuple(homes)[3:])
    design = linear_designs.build_fold_designs(spark.createDataFrame(homes), 2, recipe)[
        1
    ]
    training = homes[:2800]
    columns = [
        (
            training[name] == level
            if level
            else training[name] / training[name].std(ddof=0)
        )
        for name, level in design.columns
    ]
    x = np.array(columns, float).T
    y = np.log(training["sale_price"])
    weights, _, rank, _ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-10)
    assert design.rank() == rank == len(weights) - 3 == 2100
    assert np.allclose(design.solve(0, 0).weights, weights, atol=1e-8)


def test_design_supports_unique_category_level_per_row(spark):
    homes = spark.range(110_000).selectExpr(
        "id",
        "int(id % 2) + 1 AS fold",
        "id + 9 AS sale_price",
        "string(id) AS misc_feature",
    )
    design = linear_designs.build_fold_designs(homes, 2, Recipe(("misc_feature",)))[1]
    assert design.rank() == len(design.columns) == 54_999


def test_design_rank(spark, data_dir):
    expected = []
    for fold, training, _ in split_by_fold(read_development_set(data_dir)):
        design = brute_force.build_design_matrix(training, training)
        rank = int(np.linalg.matrix_rank(design - design.mean(), 1e-8))
        expected.append(
            {
                "fold": fold,
                "training_homes": len(design),
                "width": design.shape[1],
                "design_rank": rank,
            }
        )
    assert_same_rows(linear_studies.design_matrix_rank(spark, data_dir), expected)


def test_penalty_sweeps(spark, data_dir):
    homes = read_development_set(data_dir)
    ridge = [
        {"alpha": a} | cross_validate(homes, make_linear_learner(ridge=a))
        for a in (5.0, 50.0)
    ]
    assert_same_rows(linear_studies.ridge_alpha_sweep(spark, data_dir, (5, 50)), ridge)
    lasso = [
        {"alpha": a} | cross_validate(homes, make_linear_learner(alpha=a))
        for a in (0.0002, 0.0009)
    ]
    sweep_results = to_pandas(
        linear_studies.lasso_alpha_sweep(spark, data_dir)
    ).sort_values("alpha")
    assert_same_rows(sweep_results.iloc[[1, -1]][list(lasso[0])], lasso, margin=2e-4)
    assert sweep_results["mean_nonzero"].is_monotonic_decreasing


def test_seed_robustness_refits_with_new_folds_per_seed(spark, data_dir):
    learner = make_linear_learner(alpha=0.0004, l1_ratio=0.9)
    seeds = (42, 777)
    runs = pd.DataFrame(
        cross_validate(
            brute_force.with_folds(read_development_set(data_dir), s), learner
        )
        for s in seeds
    )
    candidates = {"sparse": Lasso(0.01), "net": ElasticNet()}
    actual = linear_studies.penalty_seed_robustness(spark, data_dir, candidates, seeds)
    scores = runs["mean_cv_rmse"]
    expected = [
        0.0004,
        0.9,
        scores.mean(),
        scores.max(),
        scores.std(),
        runs["oof_rmse"].mean(),
    ]
    assert actual.where("candidate = 'net'").first()[1:-1] == pytest.approx(
        expected, abs=1e-7
    )


def test_outlier_removal_effect(spark, data_dir):
    splits = brute_force.sides(data_dir)
    ridge = make_linear_learner(ridge=15)
    expected = []
    with_outliers = brute_force.with_folds(
        pd.concat([splits["development"], splits["removed"]])
    )
    for variant, homes in (
        ("outliers_removed", splits["development"]),
        ("outliers_kept", with_outliers),
    ):
        mean_predictions = np.mean(
            [
                ridge(training, splits["holdout"])
                for _, training, _ in split_by_fold(homes)
            ],
            0,
        )
        scores = cross_validate(homes, ridge) | {
            "holdout_rmse": brute_force.rmse(mean_predictions - splits["holdout"]["y"])
        }
        del scores["oof_rmse"]
        expected.append({"variant": variant, "training_homes": len(homes)} | scores)
    assert_same_rows(linear_studies.outlier_removal_effect(spark, data_dir), expected)


def test_ablation_matches_refit_without_feature_group(spark, data_dir):
    expected = []
    for variant, dropped in linear_studies.DROPPED_GROUPS.items():
        features = [name for name in FEATURES if name not in dropped]
        scores = cross_validate(
            read_development_set(data_dir),
            make_linear_learner(ridge=15, features=features),
        )
        expected.append({"variant": variant, "features": len(features)} | scores)
    assert_same_rows(linear_studies.feature_group_ablation(spark, data_dir), expected)


def test_engineered_features_are_fitted_per_fold(spark, data_dir):
    homes = read_development_set(data_dir)
    ridge = make_linear_learner(ridge=15)

    def predict_with_imputed_frontage(
        training: pd.DataFrame, validation: pd.DataFrame
    ) -> np.ndarray:
        medians = training.groupby("neighborhood")["lot_frontage"].median()
        splits = (training, validation)
        return ridge(
            *(
                df.fillna({"lot_frontage": df["neighborhood"].map(medians)})
                for df in splits
            )
        )

    with_total_area = homes.assign(
        total=homes["total_bsmt_sf"] + homes["first_flr_sf"] + homes["second_flr_sf"]
    )
    expected = {
        "baseline": cross_validate(homes, ridge),
        "total_area": cross_validate(
            with_total_area,
            make_linear_learner(ridge=15, features=(*SELECTED_FEATURES, "total")),
        ),
        "neighborhood_median_fill": cross_validate(
            homes, predict_with_imputed_frontage
        ),
    }
    trials = to_pandas(
        linear_studies.engineered_feature_trials(spark, data_dir)
    ).set_index("variant")
    for variant, scores in expected.items():
        assert trials.loc[variant, list(scores)].to_dict() == pytest.approx(scores)
    baseline = expected["baseline"]["mean_cv_rmse"]
    assert np.allclose(trials["gain"], baseline - trials["mean_cv_rmse"])
    assert 0 < abs(trials.loc["quantile_scaling", "gain"]) < 0.3 * baseline


@pytest.mark.parametrize(
    "rows, l1, l2", [(200, 0.5, 0), (200, 5, 1), (15, 0.01, 0), (50, 1e6, 0)]
)
def test_penalised_solution_is_optimal_with_collinear_columns(rows, l1, l2):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 30))
    one_hot = np.eye(6)[np.arange(rows) % 6]
    collinear = [x[:, 0], x[:, 1] + x[:, 2], np.zeros(rows), one_hot[:, 1]]
    x = np.column_stack([np.ones(rows), x, *collinear, one_hot[:, 1:]])
    gram = x.T @ x
    xty = x.T @ (x[:, :5].sum(axis=1) + 2 * one_hot[:, 2] + rng.normal(size=rows))
    products = linear_solvers.Products(gram[:-5], gram.diagonal()[-5:])
    solution = linear_solvers.solve_elastic_net(products, xty, l1, l2)
    (intercept_neg_grad, *neg_grad), weights = xty - gram @ solution, solution[1:]
    neg_grad = neg_grad - l2 * weights
    active = weights != 0
    assert np.allclose(neg_grad[active], l1 * np.sign(weights[active]), atol=1e-6)
    assert (
        abs(intercept_neg_grad) < 1e-6
        and (np.abs(neg_grad[~active]) <= l1 + 1e-6).all()
    )


def make_raw_columns_and_batch(numbers: int, levels: int, homes: int):
    """Build a column layout and single-fold Arrow batch with numeric features and one categorical."""
    stats = NumericStats(0.0, 0.0, 1.0, 0.0, True, [], [])
    names = [f"n{n}" for n in range(numbers)]
    level_names = [f"level {n}" for n in range(levels)]
    preprocessor = FoldPreprocessor(
        homes, stats, dict.fromkeys(names, stats), {"kind": level_names}, {}
    )
    values = dict.fromkeys([TARGET, *names], np.arange(homes) % 7 + 1.0)
    categories = [level_names[n % levels] for n in range(homes)]
    batch = pa.record_batch(
        {"fold": np.ones(homes, np.int32), "kind": categories, **values}
    )
    return linear_designs._RawColumnLayout([preprocessor]), batch


def test_task_emits_partial_sums_once_per_level(monkeypatch):
    layout, batch = make_raw_columns_and_batch(numbers=2, levels=50, homes=100)

    def compute_gram_entries(num_batches: int) -> pd.Series:
        table = pa.Table.from_batches(layout.products([batch] * num_batches))
        return table.to_pandas().set_index(["i", "j"])["total"].sort_index()

    monkeypatch.setattr(linear_designs, "_CELLS_AT_ONCE", 100)
    expected = 20 * compute_gram_entries(1)
    assert compute_gram_entries(20).equals(expected)
    monkeypatch.setattr(linear_designs, "_LEVEL_SUMS_PER_FOLD", 10 * layout.leading)
    assert compute_gram_entries(20).groupby(["i", "j"]).sum().equals(expected)


def test_gram_aggregation_uses_bounded_memory():
    layout, batch = make_raw_columns_and_batch(numbers=60, levels=5, homes=10_000)
    _, peak_mb = measure_peak_memory_mb(lambda: list(layout.products([batch] * 12)))
    assert peak_mb < 120
