"""Permutation importance: the increase in out-of-fold error when a raw feature is permuted.

Permutation is implemented as a join. Within each fold, rows are ranked in one random order as
recipients and in another as donors, then joined on rank. This gives a uniform random permutation
for folds of any size.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, batched, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthmark.functions.columns import is_finite
from hearthmark.functions.errors import PREDICTION, log_error
from hearthmark.learners.base import Predictor
from hearthmark.models.ensemble import Ensemble, iter_model_rows
from hearthmark.models.trees import BoostedTrees
from hearthmark.operators.blocks import rebatch_to_tables
from hearthmark.operators.coded_homes import RecordEncoding, encode_homes
from hearthmark.operators.guards import require_columns, require_no_violations
from hearthmark.operators.ordering import rank_randomly
from hearthmark.operators.profiling import with_feature_names
from hearthmark.operators.splits import SEED
from hearthmark.runtime import cores
from hearthmark.schema import KEY
from hearthmark.sources.folders import ScratchSpace

DEFAULT_REPEATS = 5

_UNSHUFFLED = -1
_FEATURES_PER_PASS = 8
_PAIRS_PER_TASK = 500_000
_PAIRS_PER_BATCH = 40_000

# Prediction changes below this precision are floating-point noise caused by summation order.
_CHANGE_DECIMALS = 12


def pair_with_donors(
    homes: DataFrame, features: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Return one row per home and ``repeat``, with its donor's ``features`` in a ``donor`` struct."""
    ids_df = homes.select(KEY, "fold")
    recipients_df = rank_randomly(ids_df, ["fold"], KEY, F.lit(seed))
    repeated_df = ids_df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    )
    donors_df = rank_randomly(
        repeated_df, ["fold", "repeat"], KEY, F.lit(seed), F.col("repeat")
    )
    # Force sort-merge joins: the rows, and even their ids alone, use far more memory than their
    # file size suggests, so they must not be broadcast.
    pairs_df = donors_df.withColumnRenamed(KEY, "donor_id").join(
        recipients_df.hint("merge"), ["fold", "place"]
    )
    num_partitions = max(
        cores(homes.sparkSession), math.ceil(ids_df.count() * repeats / _PAIRS_PER_TASK)
    )

    def sort_merge_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return left.repartition(num_partitions, key).join(
            right.repartition(num_partitions, key).hint("merge"), key
        )

    donor_features_df = homes.selectExpr(
        f"{KEY} AS donor_id", f"struct({', '.join(features)}) AS donor"
    )
    permuted_df = sort_merge_join(pairs_df, donor_features_df, "donor_id").select(
        KEY, "repeat", "donor"
    )
    return sort_merge_join(permuted_df, homes, KEY)


def permutation_importance(
    homes: DataFrame,
    predictor: Predictor,
    features: Sequence[str],
    repeats: int = DEFAULT_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Summarise each feature's log RMSE increase over repeats and folds, with the baseline RMSE."""
    return summarise_importances(
        compute_importance_details(homes, predictor, features, repeats, seed)
    )


def compute_importance_details(
    homes: DataFrame,
    predictor: Predictor,
    features: Sequence[str],
    repeats: int = DEFAULT_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute log RMSE before and after each permutation, by ``scope``: 'fold_N' or 'all' (pooled)."""
    if repeats < 1:
        raise ValueError("Permutation importance needs at least one repeat.")
    require_columns(homes, features)
    spark = homes.sparkSession
    with ScratchSpace(spark) as scratch:
        if isinstance(predictor, Ensemble):
            encoded_df = scratch.save(encode_homes(homes, predictor))
            pairs_df = pair_with_donors(encoded_df, ["codes"], repeats, seed)
            errors_df = _compute_broadcast_model_errors(pairs_df, predictor, features)
        else:
            pairs_df = scratch.save(pair_with_donors(homes, features, repeats, seed))
            errors_df = _compute_table_model_errors(
                pairs_df, predictor, features, scratch
            )
        # Safe to collect: there is only one row per feature, repeat and fold.
        sums_df = spark.createDataFrame(_aggregate_errors(errors_df, "fold").toArrow())
    scored_count = F.sum("homes") / (repeats * len(features))
    checks = {
        "homes without one fold and model": F.abs(scored_count - homes.count()),
        "errors that are not finite": F.count_if(
            ~is_finite(F.col("before") + F.col("growth"))
        ),
    }
    require_no_violations(sums_df, checks)
    scoped_df = sums_df.withColumn(
        "scope", F.explode(F.expr("array('all', 'fold_' || fold)"))
    )
    details_df = _aggregate_errors(scoped_df, "scope").selectExpr(
        "position",
        "repeat AS repeat_no",
        "scope",
        "homes",
        "sqrt(before / homes) AS baseline_rmse",
        "sqrt((before + growth) / homes) AS shuffled_rmse",
        "shuffled_rmse - baseline_rmse AS importance",
    )
    return with_feature_names(details_df, features)


def summarise_importances(details_df: DataFrame) -> DataFrame:
    importance = F.col("importance")
    fold_stats_df = (
        details_df.filter("scope != 'all'")
        .groupBy("feature", "scope")
        .agg((F.avg(importance) > 0).cast("double").alias("positive"))
        .groupBy("feature")
        .agg(F.avg("positive").alias("positive_fold_fraction"))
    )
    repeat_stats_df = (
        details_df.filter("scope = 'all'")
        .groupBy("feature")
        .agg(
            F.avg(importance).alias("importance_mean"),
            F.coalesce(F.stddev_samp(importance), F.lit(0.0)).alias("importance_std"),
            F.min(importance).alias("importance_min"),
            F.max(importance).alias("importance_max"),
            F.avg((importance > 0).cast("double")).alias("positive_repeat_fraction"),
            F.max("baseline_rmse").alias("baseline"),
        )
    )
    global_baseline = F.max("baseline").over(Window.partitionBy())
    return (
        repeat_stats_df.join(fold_stats_df, "feature")
        .withColumn("baseline_rmse", global_baseline)
        .drop("baseline")
    )


def _aggregate_errors(errors_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the row counts, baseline squared errors (``before``) and their increase (``growth``)."""
    sum_exprs = [F.sum(name).alias(name) for name in ("homes", "before", "growth")]
    return errors_df.groupBy("position", "repeat", *group_cols).agg(*sum_exprs)


def _compute_broadcast_model_errors(
    pairs_df: DataFrame, ensemble: Ensemble, features: Sequence[str]
) -> DataFrame:
    """Compute errors for in-memory models sent to the executors. Each row is encoded once, and
    only the inputs that depend on the permuted feature are replaced."""
    encodings = RecordEncoding.by_fold(ensemble)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_to_tables(batches, _PAIRS_PER_BATCH):
            batch = pa.concat_batches(table.to_batches())
            for fold, row_indices in iter_model_rows(
                np.asarray(batch["fold"]), list(encodings)
            ):
                fold_batch = batch.take(row_indices)
                repeats, repeat_indices = np.unique(
                    fold_batch["repeat"], return_inverse=True
                )
                errors = (
                    p - np.asarray(fold_batch["actual"])
                    for p in _iter_permuted_predictions(
                        encodings[fold], fold_batch, features
                    )
                )
                baseline_sse, *permuted_sse = (
                    np.bincount(repeat_indices, np.square(error)) for error in errors
                )
                yield pa.record_batch(
                    {
                        "position": np.arange(len(permuted_sse), dtype=np.int32).repeat(
                            len(repeats)
                        ),
                        "repeat": np.tile(repeats, len(permuted_sse)),
                        "fold": np.full(len(permuted_sse) * len(repeats), fold),
                        "homes": np.tile(
                            np.bincount(repeat_indices), len(permuted_sse)
                        ),
                        "before": np.tile(baseline_sse, len(permuted_sse)),
                        "growth": (permuted_sse - baseline_sse).ravel(),
                    }
                )

    columns = ["fold", "repeat", "actual", "codes", "donor.codes AS donated"]
    schema = "position int, repeat int, fold bigint, homes bigint, before double, growth double"
    return pairs_df.selectExpr(*columns).mapInArrow(score_batches, schema)


def _iter_permuted_predictions(
    encoding: RecordEncoding, pairs: pa.RecordBatch, features: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield the baseline predictions, then the predictions with each feature permuted in turn.

    Rows whose donor has the same value keep their baseline prediction and are not rescored.
    """
    model = encoding.model
    recipients = encoding.unpack(pairs["codes"])
    donors = encoding.unpack(pairs["donated"])
    original_blocks = {
        name: encoding.inputs(name, recipients) for name in model.features
    }
    offsets = accumulate(
        (block.shape[1] for block in original_blocks.values()), initial=0
    )
    column_slices = dict(zip(original_blocks, starmap(slice, pairwise(offsets))))
    inputs = (
        np.hstack(list(original_blocks.values()))
        if original_blocks
        else np.zeros((len(pairs), 1), np.uint8)
    )
    yield (baseline := model.predict(inputs))
    for raw_feature in features:
        permuted_fields = recipients | {
            field: donors[field] for field in encoding.fields_of(raw_feature)
        }
        permuted_blocks = {
            name: encoding.inputs(name, permuted_fields)
            for name in encoding.affected_by(raw_feature)
        }
        changed_masks = [
            (block != original_blocks[name]).any(axis=1)
            for name, block in permuted_blocks.items()
        ]
        changed_rows = np.flatnonzero(np.any(changed_masks, axis=0))
        permuted_inputs = inputs[changed_rows]
        predictions = baseline.copy()
        for name, block in permuted_blocks.items():
            permuted_inputs[:, column_slices[name]] = block[changed_rows]
        if isinstance(model, BoostedTrees):
            affected_trees = model.splitting_on(permuted_blocks)
            delta = affected_trees.predict(permuted_inputs) - affected_trees.predict(
                inputs[changed_rows]
            )
        else:
            delta = model.predict(permuted_inputs) - baseline[changed_rows]
        predictions[changed_rows] += np.round(delta, _CHANGE_DECIMALS)
        yield predictions


def _compute_table_model_errors(
    pairs_df: DataFrame,
    predictor: Predictor,
    features: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute errors for table-backed models by scoring permuted rows, a few features per pass."""

    def score_feature_batch(positions: tuple[int, ...]) -> DataFrame:
        permuted_cols = {
            name: F.expr(f"if(position = {position}, donor.{name}, {name})")
            for position, name in enumerate(features)
            if position in positions
        }
        exploded_df = pairs_df.withColumn(
            "position", F.explode(F.lit([_UNSHUFFLED, *positions]))
        )
        permuted_df = exploded_df.withColumns(permuted_cols).drop("donor")
        scored_df = predictor.predict(
            permuted_df, PREDICTION, [KEY, "repeat", "position"]
        )
        baseline_error = F.first(log_error()).over(
            Window.partitionBy(KEY, "repeat").orderBy("position")
        )
        sq_error_delta = F.round(log_error() - baseline_error, _CHANGE_DECIMALS) * (
            log_error() + baseline_error
        )
        errors_df = scored_df.withColumns(
            {
                "homes": F.lit(1),
                "before": baseline_error * baseline_error,
                "growth": sq_error_delta,
            }
        )
        return scratch.save(
            _aggregate_errors(
                errors_df.filter(F.col("position") != _UNSHUFFLED), "fold"
            )
        )

    return reduce(
        DataFrame.union,
        map(score_feature_batch, batched(range(len(features)), _FEATURES_PER_PASS)),
    )
