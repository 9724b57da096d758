"""Select the subset of experiments that blends best, from a directory of prediction files."""

import math
from fractions import Fraction
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.operators import blending, evaluation
from hearthmark.operators.weight_search import (
    ErrorProducts,
    select_best_weights_per_blend,
)
from hearthmark.plans.blend_selection import PAIR_STEPS, TRIO_STEPS
from hearthmark.plans.saved_predictions import (
    BASELINE_EXPERIMENT,
    export_prediction_errors,
)
from hearthmark.runtime import (
    DataError,
    collect_at_most,
    run_concurrently,
    create_small_df,
)
from hearthmark.schema import KEY, PRICE
from hearthmark.sources.folders import Folder, ScratchSpace, publish
from hearthmark.sources.prediction_files import read_prediction_files

# Number of weight grid steps for each blend size.
_STEPS = {1: 1, 2: PAIR_STEPS, 3: TRIO_STEPS}


def choose_blend_from_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None = None,
    baseline: str = BASELINE_EXPERIMENT,
    least_share: float = 0.8,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every blend of up to three experiments in ``files_dir``, and publish the best.

    If ``files_dir`` is omitted, the saved predictions in ``data_dir`` are first exported to a
    scratch directory. An experiment is eligible if it matches at least ``least_share`` of the
    baseline's homes on id, fold and price. Blends are ranked by cross-fitted RMSE on the homes
    common to all eligible experiments.
    """
    with ScratchSpace(spark) as scratch, publish(
        spark, output_dir, "blend_choice"
    ) as output:
        files_dir = files_dir or _export_predictions(
            spark, data_dir, scratch.new_path()
        )
        predictions_df = scratch.save(
            read_prediction_files(spark, files_dir, scratch).dropna(subset=KEY)
        )
        eligibility_df = output.write_summary(
            "experiments", _check_eligibility(predictions_df, baseline, least_share)
        )
        other_names = sorted(
            {row.experiment for row in eligibility_df.collect() if row.eligible}
            - {baseline}
        )
        names = [baseline, *other_names]
        matched_df = scratch.save(blending.align_predictions(predictions_df, names))
        aligned_df = blending.filter_aligned(matched_df)
        scored_df = _score_blends(
            spark, ErrorProducts.of(aligned_df, len(names)), names
        )
        sort_key = F.round("cross_fitted_rmse", evaluation.SCORE_DECIMALS)
        blends_df = output.write_summary(
            "blends", scored_df, sort_key, F.size("positions"), "members"
        )

        best_blend = blends_df.first()
        best_weights = dict(
            zip(
                (names[position] for position in best_blend.positions),
                best_blend.weights,
            )
        )
        blended_df = blending.blend_predictions(
            aligned_df, dict.fromkeys(names, 0.0) | best_weights
        )
        reports = {
            "weights": create_small_df(
                spark, best_weights.items(), "experiment string, weight double"
            ),
            "fold_scores": evaluation.fold_errors(blended_df).orderBy("fold"),
            "metrics": evaluation.compute_metrics(blended_df),
        }
        write_tasks = [
            partial(output.write_summary, *report) for report in reports.items()
        ]
        write_tasks.append(
            partial(
                output.write_csv, "misaligned", blending.filter_misaligned(matched_df)
            )
        )
        run_concurrently(spark, write_tasks)
    weight_cols = [
        F.get("weights", size - 1).alias(f"weight_{size}") for size in _STEPS
    ]
    return blends_df.select(
        "members", *weight_cols, "homes", "oof_rmse", "cross_fitted_rmse"
    )


def _export_predictions(spark: SparkSession, data_dir: str, path: str) -> str:
    export_prediction_errors(spark, data_dir, path)
    return (
        Folder.for_output(spark, path, "prediction_errors").latest() / "errors"
    ).path


def _check_eligibility(
    predictions_df: DataFrame, baseline: str, least_share: float
) -> DataFrame:
    """Return each experiment's baseline match count, eligibility and exclusion reason, if any."""
    valid_df = evaluation.filter_valid_predictions(predictions_df)
    join_keys = [KEY, "fold", PRICE]
    baseline_df = valid_df.filter(F.col("experiment") == baseline).select(*join_keys)
    counts_df = (
        valid_df.join(baseline_df, join_keys, "left_semi").groupBy("experiment").count()
    )
    match_counts = dict(
        collect_at_most(counts_df, blending.MAX_EXPERIMENTS, "experiments")
    )
    if baseline not in match_counts:
        raise DataError(f"The baseline {baseline} has no usable predictions.")
    min_matches = math.ceil(Fraction(str(least_share)) * match_counts[baseline])
    reason = (
        f"fewer than {min_matches} homes with the fold and price that {baseline} has"
    )
    all_counts = {
        name: match_counts.get(name, 0)
        for name in blending.experiment_names(predictions_df)
    }
    return create_small_df(
        predictions_df.sparkSession,
        [
            (name, n, n >= min_matches, None if n >= min_matches else reason)
            for name, n in all_counts.items()
        ],
        "experiment string, matching_homes bigint, eligible boolean, reason string",
    )


def _score_blends(
    spark: SparkSession, products: ErrorProducts, names: list[str]
) -> DataFrame:
    """Return one row per blend with its ``positions`` in ``names``, best weights and RMSEs."""
    sorted_positions = sorted(range(len(names)), key=names.__getitem__)
    selection_dfs = [
        select_best_weights_per_blend(
            spark, products, list(combinations(sorted_positions, size)), steps
        )
        for size, steps in _STEPS.items()
        if size <= len(names)
    ]
    members = F.array_join(
        F.transform("positions", lambda position: F.lit(names)[position]), "+"
    )
    return (
        reduce(DataFrame.union, selection_dfs)
        .groupBy(members.alias("members"), "positions")
        .agg(
            F.expr("max(weights) FILTER (WHERE scope = 'all') AS weights"),
            F.max("homes").alias("homes"),
            F.expr("max(rmse_log) FILTER (WHERE scope = 'all') AS oof_rmse"),
            F.expr(
                "max(rmse_log) FILTER (WHERE scope = 'cross_fitted') AS cross_fitted_rmse"
            ),
        )
    )
