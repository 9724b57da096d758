"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from hearthmark.operators.fold_statistics import compute_numeric_statistics
from hearthmark.operators.recipes import LINEAR_RECIPE
from hearthmark.plans import (
    exploration,
    preparation,
    saved_predictions,
    scoring,
    tuning,
)


@pytest.fixture
def plan_of(spark, made_up_dir, capsys):
    def capture_plan(job) -> str:
        job(spark, made_up_dir).explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [preparation.holdout_split, preparation.assign_folds, tuning.best_step_per_fold],
)
def test_rows_are_not_shuffled(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_fold_assignment_prunes_unused_columns(plan_of):
    assert re.findall("ReadSchema: (.*)", plan_of(preparation.assign_folds)) == [
        "struct<id:bigint,gr_liv_area:int,sale_price:bigint>"
    ]


def test_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThan(gr_liv_area,4000)" in plan_of(exploration.large_home_review)


@pytest.mark.parametrize(
    "job", [saved_predictions.worst_errors_per_fold, tuning.trial_leaderboard]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .*, (5|16), Partial", plan_of(job))


def test_linear_scoring_uses_no_python_udfs(plan_of):
    assert "Python" not in plan_of(scoring.score_linear_ensemble)


def test_worst_errors_join_does_not_broadcast_homes(plan_of):
    assert "Broadcast" not in plan_of(saved_predictions.worst_errors_overall)


def test_split_audit_partition_count_scales_with_row_count(plan_of, monkeypatch):
    assert "Broadcast" not in plan_of(saved_predictions.saved_split_audit)
    monkeypatch.setattr("hearthmark.operators.evaluation._AUDITED_PER_TASK", 2)
    plan = plan_of(saved_predictions.saved_split_audit)
    saved_partitions, sold_partitions = map(
        int, re.findall(r"hashpartitioning\(id#\w+, (\d+)\)", plan)
    )
    assert saved_partitions == sold_partitions > 500


def test_numeric_statistics_do_not_broadcast_distinct_values(plan_of):
    def compute_statistics(spark, data_dir):
        training_df = LINEAR_RECIPE.training_frame(
            preparation.read_development(spark, data_dir)
        )
        stats_df = compute_numeric_statistics(training_df, LINEAR_RECIPE.numbers, 5)
        assert len(stats_df.collect()) == 5 * len(LINEAR_RECIPE.numbers)
        return stats_df

    assert "Broadcast" not in plan_of(compute_statistics)
