"""Permutations stay within folds, and importances match those from permuting the raw table."""

import numpy as np
import pandas as pd
import pytest
from hearthmark.models.blend import ENSEMBLES
from hearthmark.operators.permutation import pair_with_donors, permutation_importance
from hearthmark.plans.preparation import read_development
from hearthmark.runtime import DataError
from hearthmark.schema import FEATURES
from tests import brute_force
from tests.support import assert_same_rows, read_rows, to_pandas
from tests.test_saved_models import REFERENCE_SCORERS

# Includes numeric features that determine whether another feature is structurally missing.
PERMUTED_FEATURES = [
    "overall_qual",
    "lot_frontage",
    "garage_cars",
    "garage_type",
    "fireplaces",
    "utilities",
]


@pytest.fixture(scope="module")
def homes(spark, made_up_dir):
    return read_development(spark, made_up_dir)


@pytest.fixture(scope="module")
def donors(homes) -> pd.DataFrame:
    pairs = pair_with_donors(homes, ["id"], repeats=3, seed=7)
    return to_pandas(pairs.selectExpr("repeat", "fold", "id", "donor.id AS donor"))


def test_donors_form_a_permutation_per_repeat_and_fold(homes, donors):
    assert (
        len(donors) == 3 * homes.count()
        and not donors.duplicated(["repeat", "id"]).any()
    )
    for _, pairs in donors.groupby(["repeat", "fold"]):
        assert sorted(pairs["id"]) == sorted(pairs["donor"])
    assert (donors["id"] == donors["donor"]).mean() < 0.1
    assert donors.duplicated(["id", "donor"]).mean() < 0.1


@pytest.mark.parametrize("kind", ENSEMBLES)
def test_importances_match_brute_force_permutation(
    spark, made_up_dir, homes, donors, kind
):
    homes_pdf = brute_force.read_development_set(made_up_dir).set_index(
        "id", drop=False
    )
    models = read_rows(made_up_dir, f"{kind}_checkpoints")

    def compute_rmses(pdf: pd.DataFrame) -> np.ndarray:
        fold_pdfs = [pdf[pdf["fold"] == model["fold"]] for model in models]
        errors = [
            REFERENCE_SCORERS[kind](model, fold_pdf) - fold_pdf["y"]
            for model, fold_pdf in zip(models, fold_pdfs)
        ]
        return np.array(
            [brute_force.rmse(e) for e in (np.concatenate(errors), *errors)]
        )

    baseline, expected = compute_rmses(homes_pdf), []
    permutations = [
        pairs.set_index("id")["donor"][homes_pdf.index]
        for _, pairs in donors.groupby("repeat")
    ]
    for name in PERMUTED_FEATURES:
        permuted = [
            homes_pdf.assign(**{name: homes_pdf[name][ids].to_numpy()})
            for ids in permutations
        ]
        rmse_increase = np.array(list(map(compute_rmses, permuted))) - baseline
        pooled = rmse_increase[:, 0]
        expected.append(
            {
                "feature": name,
                "importance_mean": pooled.mean(),
                "importance_std": pooled.std(ddof=1),
                "importance_min": pooled.min(),
                "importance_max": pooled.max(),
                "positive_repeat_fraction": (pooled > 0).mean(),
                "positive_fold_fraction": (
                    rmse_increase[:, 1:].mean(axis=0) > 0
                ).mean(),
                "baseline_rmse": baseline[0],
            }
        )
    ensemble = ENSEMBLES[kind].load(spark, made_up_dir)
    assert_same_rows(
        permutation_importance(homes, ensemble, PERMUTED_FEATURES, repeats=3, seed=7),
        expected,
    )


def test_missing_fold_model_raises(spark, made_up_dir, homes):
    ensemble = ENSEMBLES["linear"].load(spark, made_up_dir)
    del ensemble.models[5]
    with pytest.raises(DataError, match="without one fold and model"):
        permutation_importance(homes, ensemble, PERMUTED_FEATURES)


def test_pairing_avoids_broadcast(homes, capsys):
    pairs = pair_with_donors(homes, PERMUTED_FEATURES, repeats=2, seed=7)
    assert len(pairs.collect()) == 2 * homes.count()
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.fixture
def pairing_plan_of(spark, made_up_dir, monkeypatch, capsys):
    def pair_and_explain(*args):
        pairs = pair_with_donors(*args)
        pairs.explain()
        return pairs

    def capture_plan(job) -> str:
        job(spark, made_up_dir, repeats=1)
        return capsys.readouterr().out

    monkeypatch.setattr(
        "hearthmark.operators.permutation.pair_with_donors", pair_and_explain
    )
    return capture_plan


def test_shuffled_records_are_compact(spark, made_up_dir, homes, monkeypatch):
    captured = []

    def pair_and_capture(*args):
        pairs = pair_with_donors(*args)
        captured.append(pairs.toArrow())
        return pairs

    monkeypatch.setattr(
        "hearthmark.operators.permutation.pair_with_donors", pair_and_capture
    )
    permutation_importance(
        homes, ENSEMBLES["tree"].load(spark, made_up_dir), FEATURES, repeats=1
    )
    assert len(captured[0]) == homes.count() and captured[0].nbytes < 200 * len(
        captured[0]
    )


def test_partition_count_scales_with_pair_count(homes, monkeypatch):
    monkeypatch.setattr("hearthmark.operators.permutation.cores", lambda spark: 2)
    monkeypatch.setattr(
        "hearthmark.operators.permutation._PAIRS_PER_TASK", homes.count()
    )
    assert (
        pair_with_donors(homes, ["id"], repeats=11, seed=7).rdd.getNumPartitions() == 11
    )


def test_prediction_delta_depends_only_on_trees_splitting_on_feature(
    spark, made_up_dir
):
    model = ENSEMBLES["tree"].load(spark, made_up_dir).models[1]
    bin_counts = model.binning.sizes
    rng = np.random.default_rng(0)
    codes = rng.integers(0, bin_counts, (200, len(bin_counts)))
    trees_evaluated = 0
    for index, name in enumerate(model.features):
        permuted = codes.copy()
        submodel = model.splitting_on([name])
        permuted[:, index] = rng.permutation(codes[:, index])
        expected = model.predict(permuted) - model.predict(codes)
        assert np.allclose(
            submodel.predict(permuted) - submodel.predict(codes), expected, atol=1e-12
        )
        trees_evaluated += len(submodel.trees)
    assert 0 < trees_evaluated < len(model.trees) * len(model.features)
