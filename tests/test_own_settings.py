"""Tests for experiments with user-defined columns or settings files, and their run records."""

import json

import numpy as np
import pytest

from hearthmark import cli
from tests.support import to_records, to_pandas


def add_derived_features(home: dict) -> dict:
    def apply_null_safe(func, *columns: str):
        values = [home[column] for column in columns]
        return None if None in values else func(*values)

    return home | {
        "total": apply_null_safe(
            lambda a, b: float(a + b), "total_bsmt_sf", "gr_liv_area"
        ),
        "newer": apply_null_safe(
            lambda a, b: str(a > b).lower(), "year_remod_add", "year_built"
        ),
        "group": apply_null_safe("{}/{}".format, "neighborhood", "year_built"),
    }


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": {"guesswork": 1}},
        {"weights": {"ridge": 1}, "parameters": {"ridge": {"alpha": -1}}},
        {"split": {"folds": 1}},
        {"misspelt": True},
    ],
)
def test_cli_fails_fast_on_invalid_settings(spark, made_up_dir, tmp_path, settings):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(json.dumps(settings))
    path_args = ["--data", made_up_dir, "--output", str(tmp_path)]
    assert cli.main(["configured", *path_args, str(settings_file)]) == 1
    assert list(tmp_path.iterdir()) == [settings_file]
