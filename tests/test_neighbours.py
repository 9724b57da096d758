"""The nearest-neighbour join matches a brute-force search over all pairs."""

import numpy as np
import pandas as pd
import pytest
from hearthmark.operators.recipes import NEIGHBOURS_RECIPE
from hearthmark.plans import scoring
from hearthmark.plans.preparation import read_development
from tests import brute_force, made_up
from tests.support import to_pandas

SCALE = np.array([1.0, 3.0, 0.7])


def generate_lattice_points(count: int, seed: int) -> np.ndarray:
    """Generate points with many distance ties; a third are identical and one is an outlier."""
    points = np.random.default_rng(seed).integers(0, 14, (count, 3)).astype(float)
    points[::3], points[1] = 6, 1e7
    return points


def brute_force_knn(points: np.ndarray, queries: np.ndarray) -> list[list[int]]:
    return [
        np.argsort(sum(np.square((points - q) / SCALE).T), kind="stable")[:5].tolist()
        for q in queries
    ]


def test_approximate_neighbours_have_high_recall(spark, data_dir):
    sold = brute_force.read_homes(data_dir).assign(
        y=lambda homes: np.log(homes["sale_price"])
    )
    unpriced = brute_force.read_homes(data_dir, "homes_unpriced").sort_values("id")
    exact = np.array(
        [
            d
            for _, d in brute_force.find_nearest_neighbours(
                sold, unpriced, NEIGHBOURS_RECIPE.features
            )
        ]
    )
    actual = to_pandas(scoring.approx_nearest_homes(spark, data_dir)).sort_values(
        ["id", "place"]
    )
    distances = actual["distance"].to_numpy().reshape(exact.shape)
    assert (np.diff(distances) >= 0).all() and (distances >= exact - 1e-9).all()
    assert (distances <= exact[:, -1:] + 1e-9).mean() >= 0.95
    log_prices = actual["neighbour_id"].map(sold.set_index("id")["y"])
    assert np.allclose(
        actual["prediction_log"], log_prices.groupby(actual["id"]).transform("mean")
    )


def test_returns_all_sold_homes_when_fewer_than_k(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path,
        homes_sold=made_up.make_sold_homes(20)[:3],
        homes_unpriced=made_up.make_unpriced_homes(4),
    )
    actual = to_pandas(scoring.approx_nearest_homes(spark, input_dir))
    assert actual.groupby("id")["neighbour_id"].agg(sorted).tolist() == [[1, 2, 3]] * 4
