"""Small test tables. All homes, predictions, models and malformed CSV lines are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthmark.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SELECTED_FEATURES,
    SKEWED_FEATURES,
    SOLD_COLUMN_TYPES,
)

GRADES = ["Po", "Fa", "TA", "Gd", "Ex"]
EDGE_CASE_LEVELS = ["Unknown", "Missing", "None", "N/A", "", "gd", "TA "]
# NFC and NFD forms of one letter, and two characters that UTF-16 sorts out of code point order.
EDGE_CASE_LEVELS += ["\u00e9", "e\u0301", "\uff21", "\U0001f3e0"]
SPECIAL_CHARS_TEXT = 'Shed; "as seen", it\'s ${worth} 5% \\ more=less\n' * 30
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
_COLUMN_TYPES = {
    name: _ARROW_TYPES[dtype] for name, dtype in SOLD_COLUMN_TYPES.items()
} | {
    "fold": pa.int32(),
    "budget": pa.int32(),
    "prediction_log": pa.float64(),
    "fold_scores": pa.list_(pa.float64()),
}


def write_file(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    columns = {
        name: pa.array([row[name] for row in rows], _COLUMN_TYPES.get(name))
        for name in rows[0]
    }
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", rows)
    return str(data_dir)


def make_all_tables() -> dict[str, list[dict]]:
    sold_homes = make_sold_homes(403)
    return {
        "homes_sold": sold_homes,
        "homes_unpriced": make_unpriced_homes(120),
        "home_csv_lines": make_csv_lines(),
        "outlier_lists": outlier_lists(),
        "saved_oof": saved_oof(sold_homes[:300]),
        "saved_holdout": saved_holdout(sold_homes[295:390]),
        "training_histories": make_training_histories(),
        "trial_log": trial_log(),
        "linear_checkpoints": [
            make_linear_checkpoint(fold) for fold in (3, 1, 2, 5, 4)
        ],
        "tree_checkpoints": [
            make_tree_checkpoint(fold, sold_homes) for fold in (2, 5, 1, 3, 4)
        ],
        "network_checkpoints": [
            make_network_checkpoint(fold) for fold in (5, 4, 3, 2, 1)
        ],
    }


def make_home(number: int, seed: int = 0) -> dict:
    """Generate a home whose price depends on its area, quality, age and neighborhood."""
    rng = random.Random(f"{seed}:{number}")
    row = {
        name: rng.randrange(4) if name in NUMERIC_FEATURES else rng.choice("aaabc")
        for name in FEATURES
    }
    row |= {
        name: rng.choice(GRADES) for name in ("exter_qual", "kitchen_qual", "bsmt_qual")
    }
    row |= {
        "ms_sub_class": rng.choice(["105", "11", "011"]),
        "neighborhood": rng.choice("AAAABCDEFGH"),
        "garage_finish": rng.choice(["Unf", "RFn", "Fin"]),
        "lot_frontage": rng.choice([None, *(rng.randrange(20, 150) for _ in range(4))]),
        "lot_area": int(rng.lognormvariate(9, 0.6)),
        "overall_qual": rng.randint(1, 10),
        "year_built": rng.randint(1900, 2015),
        "yr_sold": rng.randint(2016, 2023),
        "first_flr_sf": rng.randint(500, 2000) + 4000 * (number % 37 == 0),
        "second_flr_sf": rng.choice([0, rng.randint(300, 900)]),
        "bsmt_fin_sf1": rng.choice([0, rng.randint(100, 900)]),
        "bsmt_fin_sf2": rng.choice([0, rng.randint(100, 300)]),
        "garage_area": 250 * row["garage_cars"] + rng.choice([0, 0, 0, 30]),
        "misc_feature": rng.choice([None] * 20 + ["Hut", SPECIAL_CHARS_TEXT]),
    }
    row["gr_liv_area"] = row["first_flr_sf"] + row["second_flr_sf"]
    row["total_bsmt_sf"] = row["bsmt_fin_sf1"] + row["bsmt_fin_sf2"]
    log_price = 7.2 + 0.5 * math.log(row["gr_liv_area"]) + 0.13 * row["overall_qual"]
    log_price += 0.002 * (row["year_built"] - 1900) + 0.3 * (
        row["neighborhood"] in "BEG"
    )
    log_price += rng.gauss(0, 0.05) + {101: 2.0, 202: -2.0}.get(number, 0)
    size_col_by_prefix = {
        "garage_": "garage_cars",
        "bsmt_": "total_bsmt_sf",
        "pool_": "pool_area",
        "fireplace_": "fireplaces",
    }
    for name in (*CATEGORICAL_FEATURES, "garage_yr_blt"):
        if any(
            name.startswith(prefix) and not row[size_col]
            for prefix, size_col in size_col_by_prefix.items()
        ):
            row[name] = None
    for name in FEATURES:
        if name in CATEGORICAL_FEATURES and rng.random() < 0.006:
            row[name] = rng.choice(EDGE_CASE_LEVELS)
        elif (
            "bsmt_fin_sf" not in name
            and name != "total_bsmt_sf"
            and rng.random() < 0.015
        ):
            row[name] = None
    constant_or_null_features = {
        "utilities": "All",
        "kitchen_abv_gr": 1,
        "land_slope": None,
        "three_ssn_porch": None,
    }
    return {
        "id": number,
        **row,
        **constant_or_null_features,
        "sale_price": int(round(math.exp(log_price), -3)),
    }


def make_sold_homes(count: int) -> list[dict]:
    """Generate sold homes. The last 12 duplicate the first home's features; odd IDs also its price."""
    rows = [make_home(home_id) for home_id in range(1, count + 1)]
    for row in rows[-12:]:
        row |= {
            name: rows[0][name]
            for name in (*FEATURES, *["sale_price"] * (row["id"] % 2))
        }
    return rows


def make_unpriced_homes(count: int) -> list[dict]:
    """Generate unpriced homes whose IDs overlap those of the sold homes."""
    rows = [make_home(home_id, seed=1) for home_id in range(1, count + 1)]
    rows[0] = make_home(1)
    rows[1] |= dict.fromkeys(FEATURES)
    rows[2] |= dict.fromkeys(CATEGORICAL_FEATURES, "never seen")
    return [{name: row[name] for name in ("id", *FEATURES)} for row in rows]


def csv_line(number: int, **fields: str) -> str:
    row = {
        name: "NA" if value is None else str(value)
        for name, value in make_home(number).items()
    }
    return ",".join((row | {"misc_feature": "Hut"} | fields).values())


def make_csv_lines() -> list[dict]:
    """Generate raw CSV lines, including deliberately malformed and duplicate records."""
    header = ",".join(SOLD_COLUMN_TYPES)
    string_cases = [
        "",
        "NA",
        '"NA"',
        '""',
        "None",
        "na",
        " a ",
        '"a,""b"""',
        'a"b',
        '"a"b',
        '"a',
        '""""',
    ]
    string_cases.append('"' + 'long, ""quoted"" remark ' * 400 + '"')
    numeric_cases = [
        "007",
        "-3",
        "5.0",
        '"12"',
        "5.00",
        "5.",
        "+5",
        " 5",
        "5\n",
        "1e3",
        "٣",
        "-",
        "2147483647",
    ]
    numeric_cases += ["2147483648", "-2147483648", "0" * 30 + "1", "9" * 30]
    lines = [csv_line(n, fence=text) for n, text in enumerate(string_cases, 1)]
    lines += [csv_line(n, misc_val=text) for n, text in enumerate(numeric_cases, 20)]
    lines += [
        csv_line(40, sale_price=text)
        for text in ("0", "-1", "NA", "", "9.0", "7\n", '"8', str(2**63))
    ]
    lines += [
        csv_line(41, id="NA"),
        csv_line(42, id=str(2**63 - 1)),
        csv_line(43) + ",",
        csv_line(44)[:90],
    ]
    lines += ["", header]
    files = {
        ("a.csv", 5): ["\ufeff" + header, *lines],
        ("b.csv", 5): [
            header,
            csv_line(1, sale_price="1"),
            csv_line(1, sale_price="2", lot_area=""),
        ],
        ("old.csv", 1): [csv_line(50), csv_line(2, sale_price="3"), csv_line(51)],
        ("new.csv", 9): [
            header,
            csv_line(3, sale_price="4"),
            csv_line(4, sale_price="bad"),
        ],
    }
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "exported_at": START_TIME + timedelta(day),
            "line_text": text,
        }
        for (name, day), content in files.items()
        for line_no, text in enumerate(content, 1)
    ]
    return rows + rows[::7]


def outlier_lists() -> list[dict]:
    ids_by_list = {
        "review": [1, 2, 2, None, 9],
        "Review": [2],
        "stale/ö": [3, -1, 9999, 9999],
        "": [None],
    }
    return [
        {"list_name": name, "id": home_id, "note": "n"}
        for name, ids in ids_by_list.items()
        for home_id in ids
    ]


def _make_predictions(
    experiment: str, homes: list[dict], noise_std: float
) -> list[dict]:
    rng = random.Random(experiment)
    return [
        {
            "experiment": experiment,
            "id": row["id"],
            "neighborhood": row["neighborhood"],
            "sale_price": row["sale_price"],
            "fold": row["id"] % 5 + 1,
            "actual_log": math.log(row["sale_price"]),
            "prediction_log": round(
                math.log(row["sale_price"])
                + math.sin(row["id"]) / 9
                + rng.gauss(0, noise_std),
                3,
            ),
        }
        for row in homes
    ]


def _corrupt_predictions(rows: list[dict]) -> list[dict]:
    corruptions = [
        {"prediction_log": value} for value in (None, math.nan, math.inf, -math.inf)
    ]
    corruptions += [{"sale_price": value} for value in (None, 0, -5, 123_456)]
    corruptions += [
        {"fold": None},
        {"fold": 9},
        {"actual_log": 1.0},
        {"actual_log": math.nan},
        {"neighborhood": None},
    ]
    corrupt_rows = [row | corruption for row, corruption in zip(rows, corruptions * 2)]
    return (
        corrupt_rows
        + corrupt_rows[: len(corruptions)]
        + rows[len(corruptions) : -3]
        + [rows[-1] | {"id": -7}]
    )


def saved_oof(homes: list[dict]) -> list[dict]:
    boost_predictions = _make_predictions("e17_boost", homes, 0.07)
    constant_error = {
        "sale_price": homes[0]["sale_price"],
        "prediction_log": 11.0,
        "fold": 0,
    }
    return [
        *_make_predictions("e04_ridge", homes, 0.06),
        *_make_predictions("e11_lasso", homes, 0.05),
        *_make_predictions("e14_forest", homes, 0.9),
        *boost_predictions,
        *boost_predictions[::9],
        *_corrupt_predictions(_make_predictions("e23_network", homes, 0.06)),
        *[
            row | constant_error
            for row in _make_predictions('E11_Lasso; "prøve"/2 ', homes[:30], 0)
        ],
        *_make_predictions("", homes[:1], 0),
        *[
            row | {"prediction_log": None}
            for row in _make_predictions("unusable", homes[:3], 0)
        ],
    ]


def saved_holdout(homes: list[dict]) -> list[dict]:
    rows = _corrupt_predictions(_make_predictions("e11_lasso", homes, 0.05))
    for experiment, count in (("e17_boost", 80), ("e23_network", 90), ("only_held", 1)):
        rows += _make_predictions(experiment, homes[:count], 0.06)
    return [
        {
            name: row[name]
            for name in ("experiment", "id", "sale_price", "prediction_log")
        }
        for row in rows
    ]


def make_training_histories() -> list[dict]:
    """Generate training histories, including deliberately invalid and truncated JSON documents."""

    def make_fold(
        fold, validation_rmse=(0.5, 0.4, 0.4, 0.39995, 0.41, 0.2, 0.3), **overrides
    ) -> dict:
        curves = {
            "train_rmse": [0.1] * len(validation_rmse),
            "validation_rmse": validation_rmse,
        }
        return {"fold": fold} | curves | overrides

    def make_history_json(*folds, **parameters) -> str:
        return json.dumps(
            {"model": "network", "parameters": parameters, "folds": folds}
        )

    valid_json = make_history_json(
        make_fold(1),
        make_fold(2, [0.3]),
        make_fold(3, [3, 2, 1]),
        early_stopping_rounds=3,
    )
    invalid_folds = [
        make_fold(1, [0.3, None]),
        make_fold(2, [math.nan]),
        make_fold(3, ["0.3"]),
        make_fold(4, []),
        make_fold(5),
        make_fold(5, []),
    ]
    invalid_folds += [
        make_fold(6, train_rmse=[0.1]),
        make_fold(6.5),
        make_fold(None),
        make_fold("7"),
        make_fold(8, train_rmse=0.1),
        5,
        None,
    ]
    documents = [
        valid_json,
        json.dumps(
            json.loads(valid_json) | {"extra": {"folds": 1}}, indent=2, sort_keys=True
        ),
        make_history_json(make_fold(1), early_stopping_rounds=3, min_delta=0.0001),
        make_history_json(
            make_fold(1), make_fold(2, [0.2, 0.3]), early_stopping_rounds=1
        ),
        make_history_json(*invalid_folds, make_fold(9), make_fold(10.0)),
        json.dumps({"folds": [make_fold(1)]}),
        make_history_json(),
        *[
            valid_json[:-1],
            valid_json[:90],
            valid_json + "}",
            valid_json + valid_json,
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
        ],
        *["{}", '{"folds": 3}', "null", "", None],
    ]
    return [
        {"experiment": f"h{n:02}", "saved_at": START_TIME, "history_json": document}
        for n, document in enumerate(documents)
    ]


def trial_log() -> list[dict]:
    rng, rows = random.Random(0), []
    edge_case_scores = [
        None,
        [],
        [0.1, None],
        [0.1, math.nan],
        [math.inf],
        [0.15, 0.15],
        [0.1, 0.2],
    ]
    for study, num_trials, budget in (
        ("long", 60, 20),
        ("Long", 9, 30),
        ("changed", 5, 9),
        ("blank", 2, 2),
    ):
        for trial in range(num_trials):
            final_state = (
                "COMPLETE"
                if trial < 1 < len(study) % 5
                else rng.choice(["COMPLETE"] * 5 + ["PRUNED", "FAIL"])
            )
            for step, state in enumerate(
                ["WAITING", "COMPLETE", "RUNNING", final_state]
            ):
                settings = {"blank": None, "changed": f"v{step == 0}"}.get(
                    study, rng.choice([None, "v"])
                )
                scores = (
                    rng.choice(edge_case_scores)
                    if trial % 3 == 1
                    else [round(rng.random(), 4) for _ in range(5)]
                )
                rows.append(
                    {
                        "study": study,
                        "trial_no": trial,
                        "trial_state": state,
                        "logged_at": START_TIME + timedelta(trial, step),
                        "budget": budget - (step > 0),
                        "settings_json": settings,
                        "params_json": rng.choice([None, json.dumps({"depth": step})]),
                        "fold_scores": scores,
                    }
                )
    return rng.sample(rows + rows[::5], len(rows + rows[::5]))


def _make_scaling(name: str, rng: random.Random) -> dict:
    scale = 7 if name in SKEWED_FEATURES else 1000
    return {
        "feature": name,
        "fill": rng.random() * scale,
        "center": rng.random() * scale,
        "spread": scale + rng.random(),
    }


def _sample_levels(rng: random.Random, min_levels: int = 0) -> list[str]:
    candidates = [
        "a",
        "b",
        "c",
        "A",
        "NoGarage",
        "NoBasement",
        "NoFireplace",
        "NoFence",
        SPECIAL_CHARS_TEXT,
        *EDGE_CASE_LEVELS,
    ]
    return rng.sample(candidates, rng.randint(min_levels, 12))


def make_linear_checkpoint(fold: int) -> dict:
    rng = random.Random(fold)

    def sample_weight() -> float:
        return rng.choice([0.0, rng.gauss(0, 0.05)])

    levels_by_feature = {
        name: _sample_levels(rng)
        for name in SELECTED_FEATURES
        if name in CATEGORICAL_FEATURES
    }
    return {
        "fold": fold,
        "intercept": 12 + rng.random(),
        "numbers": [
            _make_scaling(name, rng) | {"weight": sample_weight()}
            for name in rng.sample(SELECTED_FEATURES, 55)
            if name in NUMERIC_FEATURES
        ],
        "categories": [
            {
                "feature": name,
                "fill": rng.choice("abz"),
                "levels": levels,
                "weights": [sample_weight() for _ in levels],
            }
            for name, levels in levels_by_feature.items()
        ],
    }


def make_tree_checkpoint(fold: int, homes: list[dict]) -> dict:
    """Generate a tree checkpoint with few features, so paths often split on the same one twice."""
    rng, nodes = random.Random(fold), []
    features = [
        "lot_frontage",
        "overall_qual",
        "gr_liv_area",
        "garage_type",
        "fence",
        "misc_feature",
    ]
    node_defaults = dict.fromkeys(
        [
            "feature",
            "threshold",
            "levels",
            "left_node",
            "right_node",
            "cover",
            "gain",
            "leaf_value",
        ]
    )

    def build_subtree(tree_id: int, node_id: int, depth: int) -> int:
        if depth == 4 or rng.random() < 0.2:
            node = {"cover": rng.randint(1, 50), "leaf_value": rng.gauss(0, 0.1)}
        else:
            name = rng.choice(features)
            left = 2 * node_id + 2
            right = 2 * node_id + 1
            split_condition = (
                {"levels": _sample_levels(rng, 1)}
                if name in CATEGORICAL_FEATURES
                else {"threshold": float(rng.choice(homes)[name] or 0)}
            )
            cover = build_subtree(tree_id, left, depth + 1) + build_subtree(
                tree_id, right, depth + 1
            )
            node = {
                "feature": name,
                "left_node": left,
                "right_node": right,
                "cover": cover,
                "gain": rng.random(),
                **split_condition,
            }
        nodes.append({"tree": tree_id, "node": node_id} | node_defaults | node)
        return node["cover"]

    for tree_id in range(1, 8):
        build_subtree(tree_id, 0, 0)
    return {
        "fold": fold,
        "bias": 12.0 + fold / 10,
        "trees_used": 7 - fold,
        "nodes": nodes,
    }


def make_network_checkpoint(fold: int) -> dict:
    rng = random.Random(fold)

    def sample_matrix(num_rows: int, num_cols: int) -> list[list[float]]:
        return [
            [rng.gauss(0, num_cols**-0.5) for _ in range(num_cols)]
            for _ in range(num_rows)
        ]

    embeddings = []
    for name in rng.sample(CATEGORICAL_FEATURES, len(CATEGORICAL_FEATURES)):
        levels = _sample_levels(rng, 1)
        embeddings.append(
            {
                "feature": name,
                "levels": levels,
                "vectors": sample_matrix(len(levels), rng.randint(2, 4)),
            }
        )
    layer_sizes = [
        len(NUMERIC_FEATURES) + sum(len(entry["vectors"][0]) for entry in embeddings),
        12,
        8,
        4,
        1,
    ]
    return {
        "fold": fold,
        "target_mean": 12.0,
        "target_std": 0.3 + fold / 20,
        "numbers": [
            _make_scaling(name, rng)
            for name in rng.sample(NUMERIC_FEATURES, len(NUMERIC_FEATURES))
        ],
        "categories": embeddings,
        "layers": [
            {
                "weights": sample_matrix(n_out, n_in),
                "biases": sample_matrix(1, n_out)[0],
            }
            for n_in, n_out in zip(layer_sizes, layer_sizes[1:])
        ],
    }
