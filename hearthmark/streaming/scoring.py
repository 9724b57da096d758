"""Predict prices for a stream of homes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.models.blend import SAVED_MODEL_WEIGHTS, Blend
from hearthmark.schema import KEY, PRICE
from hearthmark.sources.folders import Folder
from hearthmark.sources.tables import stream_table
from hearthmark.streaming.queries import run_stream


def stream_score_homes(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    weights: Mapping[str, float] = SAVED_MODEL_WEIGHTS,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score new homes with the saved blend, append each price exactly once and return all prices."""
    folder = Folder.for_output(spark, output_dir, "streamed_prices")
    homes_df = stream_table(spark, data_dir, "homes_unpriced", files_per_batch)
    scored_df = Blend.load(spark, models_dir or data_dir, weights).price(homes_df)
    prices_df = scored_df.select(KEY, F.col("prediction_price").alias(PRICE))
    path = (folder / "prices").path
    run_stream(
        prices_df.writeStream.format("parquet").option("path", path), folder, interval
    )
    return spark.read.schema(prices_df.schema).parquet(path)
