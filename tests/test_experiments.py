"""Test experiment outputs, input validation and the CLI."""

import json

import numpy as np
import pytest

from hearthmark import cli
from hearthmark.plans.preparation import read_development
from tests import brute_force, made_up
from tests.support import read_csv_files, to_pandas


def relative_error(predictions_df, column: str = "prediction_log") -> float:
    actual_log = np.log(predictions_df["sale_price"].dropna())
    return (
        brute_force.rmse((predictions_df[column] - actual_log).dropna())
        / actual_log.std()
    )


def test_cli_forwards_options(spark, made_up_dir, tmp_path):
    path_args = ["--data", made_up_dir, "--output", str(tmp_path)]
    options = (
        "--name mix --learner ridge=0.5 --learner lasso=0.5 --set lasso.alpha=9 "
        "--folds 3 --skip-holdout"
    )
    assert cli.main(["experiment", *path_args, *options.split()]) == 0
    reports_dir = tmp_path / "mix/run-000001/reports"
    assert read_csv_files(reports_dir / "metrics.csv")["side"].tolist() == [
        "development"
    ]
    models_df = read_csv_files(reports_dir / "lasso_fold_models.csv")
    assert len(models_df) == 3 and models_df["zero_coefficients"].equals(
        models_df["width"]
    )
    assert cli.main(["score", *path_args]) == 0
    assert (
        cli.main(["run", "worst_errors_overall", *path_args, "--set", "count=1"]) == 0
    )
    result_df = spark.read.parquet(
        f"{tmp_path}/results/worst_errors_overall/run-000001/table"
    )
    assert result_df.count() == 7


@pytest.mark.parametrize("fault", [{"id": 1}, {"sale_price": 0}, {"lot_area": -1}])
def test_cli_fails_on_invalid_homes_without_publishing(spark, tmp_path, fault):
    sold_homes = [*made_up.make_sold_homes(30), made_up.make_home(31) | fault]
    input_dir = made_up.write_tables(
        tmp_path, homes_sold=sold_homes, homes_unpriced=made_up.make_unpriced_homes(3)
    )
    assert (
        cli.main(
            [
                "experiment",
                "--data",
                input_dir,
                "--output",
                input_dir,
                "--learner",
                "ridge",
            ]
        )
        == 1
    )
    assert not list(tmp_path.rglob("_COMPLETE"))


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.discover_jobs()
    )
