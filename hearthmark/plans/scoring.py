"""Predict prices from saved models or comparable sales, and evaluate the models on new sales."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthmark.functions.errors import PREDICTION, log_error, rmse
from hearthmark.learners.neighbours import NearestHomes, comparable_sales
from hearthmark.models.blend import ENSEMBLES, SAVED_MODEL_WEIGHTS, Blend
from hearthmark.operators import blending, evaluation
from hearthmark.operators.ordering import latest_per_key
from hearthmark.runtime import checkpoint_dataframe, run_concurrently, persisted
from hearthmark.schema import KEY, PRICE, SKEWED_FEATURES
from hearthmark.sources import deliveries
from hearthmark.sources.folders import Folder, ScratchSpace, publish, read_csv
from hearthmark.sources.tables import read_table


def score_linear_ensemble(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Predict prices by averaging the saved per-fold linear models."""
    return _score_saved_model(spark, data_dir, "linear", models_dir)


def score_tree_ensemble(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Predict prices by averaging the saved per-fold boosted models, each at its best iteration."""
    return _score_saved_model(spark, data_dir, "tree", models_dir)


def score_network_ensemble(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Predict prices by averaging the saved per-fold neural networks."""
    return _score_saved_model(spark, data_dir, "network", models_dir)


def score_saved_blend(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    weights: Mapping[str, float] = SAVED_MODEL_WEIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict prices with the weighted blend of saved models and publish the submission.

    All predictions are materialized and validated before the submission write starts.
    """
    blend = Blend.load(spark, models_dir or data_dir, weights)
    scored_df = blend.price(read_table(spark, data_dir, "homes_unpriced"))
    component_cols = [f"{kind}_log" for kind in weights]
    prices_df = checkpoint_dataframe(
        scored_df.selectExpr(KEY, *component_cols, f"prediction_price AS {PRICE}")
    )
    summary_df = prices_df.agg(
        F.count("*").alias("homes"), F.avg(PRICE).alias("mean_price")
    )
    with publish(spark, output_dir, "prices") as version:
        write_actions = [
            lambda: version.write_csv(
                "submission", prices_df.select(KEY, PRICE), sep=","
            ),
            lambda: version.write_summary("summary", summary_df),
        ]
        run_concurrently(spark, write_actions)
    return prices_df


def evaluate_blend_on_deliveries(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None = None,
    weights: Mapping[str, float] = SAVED_MODEL_WEIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the saved blend with its components on delivered sales, overall and by year.

    Sales are deduplicated by id, keeping the latest accepted line. Rejected lines and sales with a
    negative area, which the models cannot score, are published with their rejection reasons.
    """
    blend = Blend.load(spark, models_dir or data_dir, weights)
    parsed_df = deliveries.parse_lines(read_table(spark, data_dir, "home_csv_lines"))
    latest_df = latest_per_key(
        deliveries.get_accepted_homes(parsed_df), [KEY], deliveries.VERSION_COLUMNS
    )
    reason = F.concat_ws(
        ", ", *(F.when(F.col(c) < 0, f"{c} is negative") for c in SKEWED_FEATURES)
    )
    component_predictions = F.array(*(f"{kind}_log" for kind in weights)).alias(
        "predictions"
    )
    with publish(spark, output_dir, "delivery_evaluation") as version:
        with persisted(parsed_df), ScratchSpace(spark) as scratch:
            version.write_csv("rejected", deliveries.get_rejected_lines(parsed_df))
            sales_df = scratch.save(latest_df.withColumn("reason", reason))
            unscorable_df = sales_df.filter("reason != ''").select(
                KEY, "file_name", "line_no", "reason"
            )
            version.write_csv("unscorable", unscorable_df)
            scored_df = blend.price(sales_df.filter("reason = ''"))
            output_df = scored_df.select(
                KEY, "yr_sold", PRICE, component_predictions, PREDICTION
            )
            predictions_df = version.write_parquet("predictions", output_df)
        scores_df = _score_components_by_year(predictions_df, weights)
        write_actions = [
            partial(version.write_summary, "scores", scores_df, "scope", "place"),
            partial(
                version.write_summary,
                "metrics",
                evaluation.compute_metrics(predictions_df),
            ),
            partial(
                version.write_csv,
                "errors",
                evaluation.list_prediction_errors(predictions_df, KEY, PRICE),
            ),
        ]
        return run_concurrently(spark, write_actions)[0]


def read_submission(
    spark: SparkSession, output_dir: str, name: str = "prices"
) -> DataFrame:
    """Read the latest submission published by ``score_saved_blend`` or the experiment ``name``."""
    path = (Folder.for_output(spark, output_dir, name).latest() / "submission").path
    return read_csv(spark, path, f"{KEY} bigint, {PRICE} double", sep=",")


def approx_nearest_homes(
    spark: SparkSession, data_dir: str, count: int = 5, reach: float = 0.5
) -> DataFrame:
    """Find comparable sales for each unpriced home. ``reach=1`` is exact; lower is cheaper."""
    sold_df = read_table(spark, data_dir, "homes_sold")
    unpriced_df = read_table(spark, data_dir, "homes_unpriced")
    return comparable_sales(sold_df, unpriced_df, NearestHomes(count, reach))


def _score_components_by_year(
    predictions_df: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    scopes = F.explode(F.expr("array_compact(array('all', 'year_' || yr_sold))"))
    rank_window = Window.partitionBy("scope").orderBy(
        F.round("rmse_log", 9), "component"
    )
    return (
        blending.explode_components(
            predictions_df.withColumn("scope", scopes), weights, ["scope"]
        )
        .groupBy("scope", "component")
        .agg(
            F.count("*").alias("homes"),
            rmse(log_error()).alias("rmse_log"),
            F.avg(F.abs(log_error())).alias("mae_log"),
            F.avg(log_error()).alias("bias_log"),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def _score_saved_model(
    spark: SparkSession, data_dir: str, kind: str, models_dir: str | None
) -> DataFrame:
    single_model_blend = Blend(
        {kind: ENSEMBLES[kind].load(spark, models_dir or data_dir)}, {kind: 1.0}
    )
    scored_df = single_model_blend.price(read_table(spark, data_dir, "homes_unpriced"))
    return scored_df.select(KEY, PREDICTION, "prediction_price")
