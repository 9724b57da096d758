from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthmark.llm.skew import hash_sample, salted_join, with_group_aggregates
from tests.support import assert_same_rows


def test_salting_spreads_hot_key_across_partitions_without_changing_results(
    uncoalesced,
):
    uncoalesced.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = uncoalesced.range(3000).selectExpr(
        "least(id % 30, 9) AS key", "id AS doc_id"
    )
    group_size = F.count("*").alias("size")
    counts_df = with_group_aggregates(skewed_df, "key", group_size, having="key > 0")
    expected_df = skewed_df.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    assert_same_rows(counts_df, expected_df.filter("key > 0"))
    assert (
        counts_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )

    lookup_df = uncoalesced.range(5, 12).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", "doc_id", "left"),
        skewed_df.join(lookup_df, "key", "left"),
    )


def test_hash_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(5000)
    assert_same_rows(
        hash_sample(df, 100, "id"), df.orderBy(F.xxhash64("id")).limit(100)
    )
    assert hash_sample(df, 9000, "id").count() == 5000
