"""Tests for published job outputs and how reruns affect them."""

import math
from pathlib import Path

import numpy as np
import pytest

from hearthmark import runtime
from hearthmark.plans import (
    blend_selection,
    preparation,
    saved_predictions,
    scoring,
    tuning,
    tuning_sql,
)
from hearthmark.runtime import DataError, create_small_df
from hearthmark.sources.folders import Folder, RollingCheckpoint
from hearthmark.sources.keyed_table import KeyedTable
from hearthmark.sources.tables import read_table
from tests import made_up
from tests.support import assert_same_rows, read_csv_files, read_rows, run_sql


def test_failed_run_keeps_previous_version_as_latest(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with folder.new_edition() as first:
        first.write_text("note", "first")
    with pytest.raises(RuntimeError), folder.new_edition():
        raise RuntimeError
    assert folder.latest().path == first.path
    with folder.new_edition() as third:
        pass
    assert [version.path for version in folder.editions()] == [third.path, first.path]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "*"])
def test_rejects_unsafe_output_folder_names(spark, name):
    with pytest.raises(ValueError, match="cannot name a folder"):
        Folder.for_output(spark, "out", name)


def test_rolling_checkpoints_use_configured_dir_and_are_cleaned_up(spark):
    with RollingCheckpoint(spark) as checkpoint:
        first = checkpoint.save(spark.range(3))
        paths = [first.inputFiles()[0], checkpoint.save(first).inputFiles()[0]]
        assert all(spark.conf.get("spark.checkpoint.dir") in path for path in paths)
        assert [Folder(spark, path).exists() for path in paths] == [False, True]
    assert not Folder(spark, paths[1]).exists()


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(5), 5, "rows")) == 5
    with pytest.raises(DataError, match="More than 4 rows"):
        runtime.collect_at_most(spark.range(5), 4, "rows")


def test_read_table_raises_on_schema_mismatch(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path, outlier_lists=[{"list_name": 1, "id": 2}]
    )
    with pytest.raises(DataError, match="list_name is number, note is absent"):
        read_table(spark, input_dir, "outlier_lists")


def test_keyed_table_compacts_only_newer_files_in_changed_bucket(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, tmp_path), "k int, v int", ["k"], ["v"], buckets=4, fan_in=2
    )

    def upsert(*rows: tuple) -> set[str]:
        table.upsert(create_small_df(spark, rows, table.schema))
        return set(table.read().inputFiles())

    assert table.read().isEmpty()
    initial_files = upsert(*((key, 5) for key in range(30)))
    upsert((1, 3)), upsert((1, 9), (1, 9))
    compacted_files = upsert((1, 4))
    assert (
        len(initial_files) == len(compacted_files) == 4
        and len(initial_files & compacted_files) == 3
    )
    upsert((1, 7))
    (new_file,) = upsert((1, 8)) ^ compacted_files
    assert "run-000006/merged" in new_file
    assert dict(table.read().collect()) == dict.fromkeys(range(30), 5) | {1: 9}


@pytest.mark.parametrize(
    "job",
    [
        saved_predictions.export_prediction_errors,
        blend_selection.select_blend_from_saved,
        scoring.evaluate_blend_on_deliveries,
    ],
)
def test_job_cleans_up_intermediate_tables(spark, made_up_dir, tmp_path, job):
    checkpoint_dir = Path(runtime.get_checkpoint_dir(spark))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    assert job(spark, made_up_dir, output_dir=str(tmp_path)).count()
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_trial_log_merge_is_incremental_and_idempotent(spark, made_up_dir, tmp_path):
    log = sorted(
        read_rows(made_up_dir, "trial_log"), key=lambda row: row["logged_at"].second
    )
    for index, batch in enumerate((log[200:], log[:250], log[:50])):
        merged = tuning.merge_trial_log(
            spark,
            made_up.write_tables(tmp_path / str(index), trial_log=batch),
            str(tmp_path),
        )
    assert_same_rows(merged, run_sql(made_up_dir, tuning_sql.MERGE_TRIAL_LOG))


def test_export_overwrites_only_experiments_in_input(
    spark, uncoalesced, made_up_dir, tmp_path
):
    first = saved_predictions.export_prediction_errors(
        uncoalesced, made_up_dir, str(tmp_path)
    )
    for partition_dir in tmp_path.glob("prediction_errors/run-000001/errors/of=*"):
        errors = read_csv_files(partition_dir)
        assert errors["place"].tolist() == list(range(1, len(errors) + 1))
        assert errors["experiment"].nunique(dropna=False) == 1
    rerun_dir = made_up.write_tables(
        tmp_path / "again", saved_oof=read_rows(made_up_dir, "saved_oof")[:4]
    )
    second = saved_predictions.export_prediction_errors(spark, rerun_dir, str(tmp_path))
    expected = first.filter("experiment != 'e04_ridge'").union(second)
    assert_same_rows(
        saved_predictions.read_prediction_errors(spark, str(tmp_path)), expected
    )


def test_homes_are_written_only_for_applied_outlier_lists(spark, made_up_dir, tmp_path):
    summary = preparation.remove_listed_outliers(spark, made_up_dir, str(tmp_path))
    homes, missing = (
        spark.read.parquet(f"{tmp_path}/outlier_removal/run-000001/{t}")
        for t in ("homes", "missing_ids")
    )
    applied = summary.filter("verdict = 'applied'").selectExpr(
        "list_name", "homes_after AS count"
    )
    assert_same_rows(homes.groupBy("list_name").count(), applied)
    assert {row.list_name for row in homes.filter("id = 9").collect()} == {"Review", ""}
    assert_same_rows(
        missing, [{"list_name": "stale/ö", "id": key} for key in (-1, 9999)]
    )


def test_blend_selection_publishes_weights_and_diagnostics(
    spark, made_up_dir, tmp_path
):
    selections = blend_selection.select_blend_from_saved(
        spark, made_up_dir, output_dir=str(tmp_path)
    )
    best = selections.filter("scope = 'all'").first()
    run_dir = tmp_path / "blend_selection/run-000001"
    assert read_csv_files(run_dir / "weights.csv")["weight"].tolist() == list(best[1:4])
    assert np.allclose(
        read_csv_files(run_dir / "metrics.csv")["rmse_log"], best.rmse_log
    )
    top_blends = read_csv_files(run_dir / "best_mixes.csv")
    assert len(top_blends) == 10 and math.isclose(
        top_blends["rmse_log"][0], best.rmse_log
    )
    assert len(read_csv_files(run_dir / "residual_correlations.csv")) == 3
    alignment_errors = read_csv_files(run_dir / "misaligned").set_index("id")["faults"]
    assert len(alignment_errors) + best.homes == 301
    assert alignment_errors[[1, 6, 8, 9, 10, 14]].str.removeprefix(
        "e23_network has "
    ).tolist() == [
        "no finite prediction",
        "no positive price",
        "another price",
        "no fold",
        "another fold",
        "rows that differ",
    ]
    assert alignment_errors[-7] == "e11_lasso has no row, e17_boost has no row"


def test_outlier_removal_avoids_partition_by_sort(
    spark, made_up_dir, tmp_path, monkeypatch
):
    partition_cols = []
    original_write = Folder.write_parquet

    def record_and_write(folder, name, df, *partition_by):
        partition_cols.extend(partition_by)
        return original_write(folder, name, df, *partition_by)

    monkeypatch.setattr(Folder, "write_parquet", record_and_write)
    summary = preparation.remove_listed_outliers(spark, made_up_dir, str(tmp_path))
    partition_dirs = list(tmp_path.glob("outlier_removal/run-000001/homes/list=*"))
    assert (
        len(partition_dirs) == summary.filter("verdict = 'applied'").count()
        and not partition_cols
    )
