"""Holdout splits and folds have exact sizes and depend only on the ids and seeds."""

import pytest
from pyspark.sql import functions as F

from hearthmark.operators import splits
from hearthmark.operators.splits import (
    Split,
    require_valid_assignment,
    with_fold,
    with_side,
)
from hearthmark.runtime import DataError
from tests import brute_force
from tests.support import assert_same_rows, to_pandas


def homes(spark, count: int):
    return spark.range(-3, count - 3).selectExpr(
        "id", "1000 AS gr_liv_area", "100 AS sale_price"
    )


@pytest.mark.parametrize("count, folds", [(5, 5), (1003, 5), (20_000, 7)])
def test_folds_are_contiguous_ranges_in_hash_order(spark, monkeypatch, count, folds):
    monkeypatch.setattr(splits, "_SHORTLIST", 1)
    ids = homes(spark, count).select("id")
    assigned = with_fold(ids.repartition(3), Split(folds=folds, fold_seed=42))
    assert_same_rows(assigned, brute_force.with_folds(to_pandas(ids), 42, folds))


@pytest.mark.parametrize(
    "count, share, held",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (16, 0.2, 4), (9, 0, 0)],
)
def test_holdout_size_is_rounded_up(spark, count, share, held):
    split_df = with_side(homes(spark, count), Split(holdout_share=share))
    assert split_df.where("side = 'holdout'").count() == held


def test_outliers_are_removed_only_outside_the_holdout(spark):
    outliers_df = homes(spark, 10).withColumn("gr_liv_area", F.lit(4001))
    for config, expected_split in (
        (Split(), "removed"),
        (Split(remove_outliers=False), "development"),
    ):
        sizes = with_side(outliers_df, config).groupBy("side").count()
        assert dict(sizes.collect()) == {"holdout": 2, expected_split: 8}


def test_splits_reject_invalid_input(spark):
    with pytest.raises(DataError, match="4 homes cannot fill 5 folds"):
        with_fold(homes(spark, 4))
    with pytest.raises(DataError, match="2 missing or repeated ids"):
        with_side(homes(spark, 9).union(homes(spark, 2)))
    with pytest.raises(DataError, match="4 prices not above 0"):
        with_side(homes(spark, 9).withColumn("sale_price", F.col("id")))


@pytest.mark.parametrize(
    "assigned, fault",
    [
        ([(0, 1)], "without a fold"),
        ([(0, 1), (0, 2), (1, 2)], "more than one fold"),
        ([(0, 1), (1, 2), (7, 2)], "no input home"),
        ([(0, 1), (1, 1)], "empty fold"),
    ],
)
def test_invalid_fold_assignment_raises(spark, assigned, fault):
    with pytest.raises(DataError, match=fault):
        require_valid_assignment(
            spark.range(2),
            spark.createDataFrame(assigned, "id bigint, fold int"),
            "fold",
            (1, 2),
        )
