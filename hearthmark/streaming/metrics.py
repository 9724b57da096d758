"""Incrementally update error metrics from a stream of out-of-fold predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.errors import is_scorable, log_error, price_error, rmse
from hearthmark.schema import PRICE
from hearthmark.sources.folders import Folder
from hearthmark.sources.keyed_table import KeyedTable
from hearthmark.sources.tables import stream_table
from hearthmark.streaming.queries import run_stream

GROUP = ("experiment", "neighborhood")


def running_metrics(predictions_df: DataFrame) -> DataFrame:
    """Aggregate metrics per group. State is only a few sums each, so late data is never dropped."""
    scorable = is_scorable()
    abs_error = F.when(scorable, F.abs(price_error()))
    price = F.when(scorable, F.col(PRICE).cast("double"))
    return predictions_df.groupBy(*GROUP).agg(
        F.count_if(scorable).alias("scored_rows"),
        F.count_if(~scorable).alias("skipped_rows"),
        rmse(F.when(scorable, log_error())).alias("rmse_log"),
        F.avg(abs_error).alias("mae"),
        (100 * F.sum(abs_error) / F.sum(price)).alias("wape_pct"),
    )


def stream_running_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert metrics for each (experiment, neighborhood) with new rows and return the full table."""
    folder = Folder.for_output(spark, output_dir, "running_metrics")
    metrics_df = running_metrics(
        stream_table(spark, data_dir, "saved_oof", files_per_batch)
    )
    table = KeyedTable(
        folder / "metrics",
        f"{metrics_df.schema.toDDL()}, batch_id bigint",
        GROUP,
        ["batch_id"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn("batch_id", F.lit(batch_id)))

    run_stream(
        metrics_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
        interval,
    )
    return table.read().drop("batch_id")
