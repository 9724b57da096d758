"""Test how blocks of homes are partitioned across Spark tasks."""

from collections import Counter

from pyspark.sql import functions as F

from hearthmark.operators import blocks


def test_repartition_balances_active_folds_with_minimal_overlap(spark, monkeypatch):
    monkeypatch.setattr(blocks, "cores", lambda spark: 4)
    blocks_df = spark.range(40).selectExpr(
        "int(id % 5 + 1) AS fold", "int(id DIV 5) AS shard"
    )
    repartitioned_df = blocks.repartition_by_fold(
        blocks_df, 80, [1, 3, 4], shard_rows=10
    )
    rows = repartitioned_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (fold, n) for fold in (1, 3, 4) for n in range(8)
    ]
    assert Counter(row.task for row in rows) == dict.fromkeys(range(4), 6)
    assert len({(row.task, row.fold) for row in rows}) == 6
