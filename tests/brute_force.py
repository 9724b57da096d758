"""Unoptimised in-memory reference implementations of the library's computations."""

import math
from functools import cache
from hashlib import md5
from itertools import combinations

import numpy as np
import pandas as pd

from hearthmark.schema import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SELECTED_FEATURES,
    SKEWED_FEATURES,
)

FOLDS = range(1, 6)
SEED = 12648430


def read_homes(data_dir: str, table: str = "homes_sold") -> pd.DataFrame:
    homes = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return homes.astype(dict.fromkeys(NUMERIC_FEATURES, float)).copy()


def shuffle_homes(homes: pd.DataFrame, seed: int) -> pd.DataFrame:
    digests = [md5(f"{seed}:{key}".encode()).hexdigest() for key in homes["id"]]
    return homes.iloc[np.argsort(digests)].reset_index(drop=True)


def with_folds(
    homes: pd.DataFrame, seed: int = SEED, num_folds: int = 5
) -> pd.DataFrame:
    fold_sizes = [
        len(indices) for indices in np.array_split(range(len(homes)), num_folds)
    ]
    return shuffle_homes(homes, seed).assign(
        fold=np.repeat(range(1, num_folds + 1), fold_sizes)
    )


@cache
def sides(data_dir: str) -> dict[str, pd.DataFrame]:
    homes = shuffle_homes(read_homes(data_dir), SEED).assign(
        y=lambda df: np.log(df["sale_price"])
    )
    holdout_size = math.ceil(len(homes) / 5)
    remaining = homes[holdout_size:]
    is_outlier = (remaining["gr_liv_area"] > 4000) & (remaining["sale_price"] < 300_000)
    return {
        "holdout": homes[:holdout_size],
        "removed": remaining[is_outlier],
        "development": with_folds(remaining[~is_outlier]),
    }


def read_development_set(data_dir: str) -> pd.DataFrame:
    return sides(data_dir)["development"]


def split_by_fold(homes: pd.DataFrame) -> list[tuple[int, pd.DataFrame, pd.DataFrame]]:
    return [
        (fold, homes[homes["fold"] != fold], homes[homes["fold"] == fold])
        for fold in FOLDS
    ]


def label_structural_nulls(homes: pd.DataFrame) -> pd.DataFrame:
    all_rows = homes["id"].notna()
    rules = {
        "NoPool": (homes["pool_area"] == 0, "pool_qc"),
        "NoFireplace": (homes["fireplaces"] == 0, "fireplace_qu"),
        "NoGarage": (
            (homes["garage_cars"] == 0) & (homes["garage_area"] == 0),
            "garage_",
        ),
        "NoBasement": (homes["total_bsmt_sf"] == 0, "bsmt_"),
        "NoAlley": (all_rows, "alley"),
        "NoFence": (all_rows, "fence"),
        "NoMiscFeature": (all_rows, "misc_feature"),
    }
    return homes.assign(
        **{
            name: homes[name].mask(is_absent & homes[name].isna(), label)
            for label, (is_absent, prefix) in rules.items()
            for name in CATEGORICAL_FEATURES
            if name.startswith(prefix)
        }
    )


def log_transform_skewed(homes: pd.DataFrame) -> pd.DataFrame:
    return homes.assign(**{name: np.log1p(homes[name]) for name in SKEWED_FEATURES})


def fill_null_level(values: pd.Series, level: str | None) -> pd.Series:
    return values.where(values.notna(), level)


def standardise(
    train_df: pd.DataFrame, homes: pd.DataFrame, numeric_features
) -> pd.DataFrame:
    train_df, homes = (
        log_transform_skewed(df)[list(numeric_features)] for df in (train_df, homes)
    )
    fill_values = pd.Series(
        {
            name: values.dropna().median() if values.notna().any() else 0
            for name, values in train_df.items()
        }
    )
    imputed_df = train_df.fillna(fill_values)
    return (homes.fillna(fill_values) - imputed_df.mean()) / imputed_df.std(
        ddof=0
    ).where(imputed_df.nunique() > 1, 1)


def build_design_matrix(
    train_df: pd.DataFrame, homes: pd.DataFrame, features=SELECTED_FEATURES
) -> pd.DataFrame:
    columns = dict(
        standardise(
            train_df, homes, [f for f in features if f not in CATEGORICAL_FEATURES]
        ).items()
    )
    train_df = label_structural_nulls(train_df)
    homes = label_structural_nulls(homes)
    for name in (f for f in features if f in CATEGORICAL_FEATURES):
        values = fill_null_level(homes[name], min(train_df[name].mode(), default=None))
        for level in sorted(set(train_df[name].dropna()))[1:]:
            columns[f"{name}={level}"] = (values == level).astype(float)
    return pd.DataFrame(columns)


def fit_linear(
    design_matrix: np.ndarray, y: np.ndarray, l1: float, l2: float
) -> tuple[float, np.ndarray]:
    """Minimise half the sum of squared errors + l1 * |w| + l2 * |w|^2 / 2."""
    x = design_matrix - design_matrix.mean(axis=0)
    target = y - y.mean()
    gram = x.T @ x + l2 * np.eye(x.shape[1])
    xty = x.T @ target
    if l1:
        weights = _solve_admm(gram, xty, l1)
    else:
        weights = (
            np.linalg.solve(gram, xty)
            if l2
            else np.linalg.lstsq(x, target, rcond=1e-10)[0]
        )
    return y.mean() - design_matrix.mean(axis=0) @ weights, weights


def _solve_admm(gram: np.ndarray, xty: np.ndarray, l1: float) -> np.ndarray:
    rho = 0.03 * gram.diagonal() + 1e-6
    inverse = np.linalg.inv(gram + np.diag(rho))
    sparse_weights = 0 * xty
    scaled_dual = 0 * xty
    for _ in range(4000):
        unthresholded = (
            inverse @ (xty + rho * (sparse_weights - scaled_dual)) + scaled_dual
        )
        scaled_dual = np.clip(unthresholded, -l1 / rho, l1 / rho)
        sparse_weights = unthresholded - scaled_dual
    return sparse_weights


def make_linear_learner(
    ridge: float = 0, alpha: float = 0, l1_ratio: float = 1, features=SELECTED_FEATURES
):
    def fit_predict(train_df: pd.DataFrame, homes: pd.DataFrame) -> np.ndarray:
        scaled_alpha = alpha * len(train_df)
        design_matrix = build_design_matrix(train_df, train_df, features).to_numpy()
        intercept, weights = fit_linear(
            design_matrix,
            train_df["y"].to_numpy(),
            scaled_alpha * l1_ratio,
            ridge + scaled_alpha * (1 - l1_ratio),
        )
        return (
            intercept
            + build_design_matrix(train_df, homes, features).to_numpy() @ weights
        )

    return fit_predict


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def cross_validate(homes: pd.DataFrame, learner) -> dict[str, float]:
    errors = [
        learner(train_df, validation_df) - validation_df["y"]
        for _, train_df, validation_df in split_by_fold(homes)
    ]
    scores = list(map(rmse, errors))
    return {
        "mean_cv_rmse": float(np.mean(scores)),
        "cv_std": float(np.std(scores)),
        "oof_rmse": rmse(np.concatenate(errors)),
    }


def experiment(data_dir: str, learner) -> pd.Series:
    """Return predictions indexed by dataset split (``side``) and id."""
    splits = {
        "development": read_development_set(data_dir),
        "holdout": sides(data_dir)["holdout"].assign(fold=0),
        "unpriced": read_homes(data_dir, "homes_unpriced").assign(fold=0),
    }
    homes = pd.concat(
        [df.assign(side=split_name) for split_name, df in splits.items()],
        ignore_index=True,
    )
    predictions = np.zeros(len(homes))
    for fold, train_df, _ in split_by_fold(splits["development"]):
        predictions += learner(train_df, homes) * (
            (homes["fold"] == fold) + (homes["fold"] == 0) / 5
        )
    return (
        homes.assign(prediction=predictions)
        .set_index(["side", "id"])["prediction"]
        .sort_index()
    )


def find_nearest_neighbours(
    train_df: pd.DataFrame, homes: pd.DataFrame, features, k: int = 5
):
    """Return the ``k`` nearest training rows and their distances for each home."""
    train_df = train_df.sort_values("id")
    train_points, query_points = (
        log_transform_skewed(df)[list(features)] for df in (train_df, homes)
    )
    train_points, query_points = (
        df.fillna(train_points.median()).to_numpy()
        for df in (train_points, query_points)
    )
    std, neighbours = train_points.std(axis=0), []
    for point in query_points:
        distances = np.sqrt(sum(np.square((train_points - point) / std).T))
        nearest_indices = np.argsort(distances, kind="stable")[:k]
        neighbours.append(
            (
                train_df[["id", "y"]].to_numpy()[nearest_indices],
                distances[nearest_indices],
            )
        )
    return neighbours


def compute_linear_terms(saved: dict, homes: pd.DataFrame) -> pd.DataFrame:
    homes = log_transform_skewed(label_structural_nulls(homes))
    terms = dict.fromkeys(SELECTED_FEATURES, 0.0)
    for numeric in saved["numbers"]:
        terms[numeric["feature"]] = (
            numeric["weight"]
            * (homes[numeric["feature"]].fillna(numeric["fill"]) - numeric["center"])
            / numeric["spread"]
        )
    for categorical in saved["categories"]:
        weights = dict(zip(categorical["levels"], categorical["weights"]))
        terms[categorical["feature"]] = [
            weights.get(level, 0.0)
            for level in fill_null_level(
                homes[categorical["feature"]], categorical["fill"]
            )
        ]
    return pd.DataFrame(terms, homes.index)


def score_linear(saved: dict, homes: pd.DataFrame) -> np.ndarray:
    return (
        saved["intercept"] + compute_linear_terms(saved, homes).sum(axis=1).to_numpy()
    )


def score_network(saved: dict, homes: pd.DataFrame) -> np.ndarray:
    homes = log_transform_skewed(label_structural_nulls(homes))
    inputs = [
        (homes[numeric["feature"]].fillna(numeric["fill"]) - numeric["center"])
        / numeric["spread"]
        for numeric in saved["numbers"]
    ]
    for categorical in saved["categories"]:
        embeddings = dict(zip(categorical["levels"], categorical["vectors"]))
        zeros = [0] * len(categorical["vectors"][0])
        inputs.append(
            [embeddings.get(level, zeros) for level in homes[categorical["feature"]]]
        )
    activations = np.column_stack(inputs)
    for layer in saved["layers"]:
        output = activations @ np.transpose(layer["weights"]) + layer["biases"]
        activations = output.clip(0)
    return output[:, 0] * saved["target_std"] + saved["target_mean"]


def _route_through_trees(saved: dict, homes: pd.DataFrame) -> list[dict[int, dict]]:
    homes = label_structural_nulls(homes)
    trees = [{} for _ in range(saved["trees_used"])]
    for node in (n for n in saved["nodes"] if n["tree"] <= saved["trees_used"]):
        goes_left = None
        if node["threshold"] is not None:
            goes_left = ~(homes[node["feature"]] > node["threshold"]).to_numpy()
        elif node["feature"]:
            goes_left = (
                fill_null_level(homes[node["feature"]], "Unknown")
                .isin(node["levels"])
                .to_numpy()
            )
        trees[node["tree"] - 1][node["node"]] = node | {"goes_left": goes_left}
    return trees


def _expected_tree_value(tree: dict[int, dict], present, node_id: int = 0):
    node = tree[node_id]
    if node["feature"] is None:
        return node["leaf_value"]
    left, right = (
        _expected_tree_value(tree, present, node[child_key])
        for child_key in ("left_node", "right_node")
    )
    left_weight = (
        node["goes_left"]
        if node["feature"] in present
        else tree[node["left_node"]]["cover"] / node["cover"]
    )
    return left_weight * left + (1 - left_weight) * right


def score_trees(
    saved: dict, homes: pd.DataFrame, present=SELECTED_FEATURES
) -> np.ndarray:
    return sum(
        (
            _expected_tree_value(tree, present)
            for tree in _route_through_trees(saved, homes)
        ),
        np.full(len(homes), saved["bias"]),
    )


def shapley_values(saved: dict, homes: pd.DataFrame) -> pd.DataFrame:
    """Compute exact Shapley values by enumerating all feature subsets.

    Shapley values are additive, so each leaf is evaluated independently.
    """
    values = {name: np.zeros(len(homes)) for name in SELECTED_FEATURES}

    def visit(tree: dict[int, dict], node: dict, path: list[tuple]) -> None:
        if node["feature"]:
            for child_key, branch_mask in (
                ("left_node", node["goes_left"]),
                ("right_node", ~node["goes_left"]),
            ):
                child = tree[node[child_key]]
                visit(
                    tree,
                    child,
                    [
                        *path,
                        (node["feature"], branch_mask, child["cover"] / node["cover"]),
                    ],
                )
            return
        path_features = {name for name, _, _ in path}
        subsets = [
            frozenset(combination)
            for size in range(len(path_features) + 1)
            for combination in combinations(path_features, size)
        ]
        subset_values = {
            subset: math.prod(
                (
                    branch_mask if name in subset else cover_ratio
                    for name, branch_mask, cover_ratio in path
                ),
                start=node["leaf_value"],
            )
            for subset in subsets
        }
        for subset in subsets:
            for name in path_features - subset:
                inverse_weight = len(path_features) * math.comb(
                    len(path_features) - 1, len(subset)
                )
                values[name] += (
                    subset_values[subset | {name}] - subset_values[subset]
                ) / inverse_weight

    for tree in _route_through_trees(saved, homes):
        visit(tree, tree[0], [])
    return pd.DataFrame(values, homes.index)
