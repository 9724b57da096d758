"""Linear model experiments comparing regularization, fold seeds, outliers and feature sets."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmark.functions.errors import PREDICTION, log_error, rmse
from hearthmark.learners.linear import (
    ElasticNet,
    FoldScore,
    Lasso,
    Ridge,
    score_candidates,
)
from hearthmark.learners.linear_designs import FoldDesign, build_fold_designs
from hearthmark.models.ensemble import encode_features
from hearthmark.models.linear import LinearEnsemble, LinearModel
from hearthmark.operators import feature_ideas
from hearthmark.operators.evaluation import summarise_folds
from hearthmark.operators.fold_statistics import fit_numbers
from hearthmark.operators.recipes import LINEAR_RECIPE, TARGET, Recipe
from hearthmark.operators.splits import Split, filter_by_side, with_fold, with_side
from hearthmark.plans.preparation import read_development
from hearthmark.runtime import (
    run_concurrently,
    broadcast_with_code,
    create_small_df,
    spread,
)
from hearthmark.schema import FEATURES, PRICE, SELECTED_FEATURES, EXCLUDED_FEATURES
from hearthmark.sources.folders import ScratchSpace, publish
from hearthmark.sources.tables import read_table

# Default alpha grids, candidate models, fold seeds and ablation groups.
RIDGE_ALPHAS = (5.0, 7.5, 10.0, 15.0, 20.0, 25.0, 30.0, 40.0, 50.0)
LASSO_ALPHAS = (
    0.00015,
    0.0002,
    0.00025,
    0.0003,
    0.0004,
    0.0005,
    0.0006,
    0.00075,
    0.0009,
)
SPARSE_CANDIDATES = {
    "baseline_elastic_net": ElasticNet(0.0004, 0.9),
    "best_lasso": Lasso(0.000225),
    "rounded_lasso": Lasso(0.00025),
    "elastic_net_0975": ElasticNet(0.00025, 0.975),
    "compact_lasso": Lasso(0.000275),
}
FOLD_SEEDS = (42, 3407, 2024, 777, 12345, 31415, 27182, 99991)
DROPPED_GROUPS = {
    "all_features": (),
    "dwelling": ("bldg_type", "house_style"),
    "second_exterior": ("exterior2nd",),
    "garage_grades": ("garage_qual", "garage_cond"),
    "zoning": ("ms_zoning",),
    "unselected": EXCLUDED_FEATURES,
}
QUANTILE_BINS = 100

# Round scores before comparing so floating-point noise does not decide which feature is dropped.
_DECIMALS = 9
_SCORES = "candidate int, fold int, homes bigint, rmse_log double, nonzero int"
FeaturesByFold = Mapping[int, Sequence[str]]


def design_matrix_rank(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Compute each fold's design matrix rank; rank deficiency makes least squares unstable."""
    designs = build_fold_designs(read_development(spark, data_dir, split), split.folds)
    rows = [
        (fold, d.fit.homes, len(d.columns), d.rank()) for fold, d in designs.items()
    ]
    return create_small_df(
        spark, rows, "fold int, training_homes bigint, width int, design_rank int"
    )


def ridge_alpha_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = RIDGE_ALPHAS,
    split: Split = Split(),
) -> DataFrame:
    """Cross-validate each ridge alpha on the same folds."""
    scores = _sweep_alphas(
        read_development(spark, data_dir, split), split, Ridge, alphas
    )
    return scores.select("alpha", "mean_cv_rmse", "cv_std", "oof_rmse")


def lasso_alpha_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = LASSO_ALPHAS,
    split: Split = Split(),
) -> DataFrame:
    """Cross-validate each lasso alpha on the same folds and count its nonzero coefficients."""
    scores = _sweep_alphas(
        read_development(spark, data_dir, split), split, Lasso, alphas
    )
    return scores.select("alpha", "mean_cv_rmse", "oof_rmse", "cv_std", "mean_nonzero")


def penalty_seed_robustness(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, ElasticNet] = SPARSE_CANDIDATES,
    seeds: Sequence[int] = FOLD_SEEDS,
    split: Split = Split(),
) -> DataFrame:
    """Cross-validate similar candidates across fold seeds to check that their ranking is stable."""
    homes = filter_by_side(
        with_side(read_table(spark, data_dir, "homes_sold"), split), "development"
    )
    labels = [
        (name, learner.alpha, learner.l1_ratio) for name, learner in candidates.items()
    ]

    def score_seed(seed: int) -> list[tuple]:
        designs = build_fold_designs(
            with_fold(homes, replace(split, fold_seed=seed)), split.folds
        )
        scores = score_candidates(designs, list(candidates.values()))
        return [(*labels[row.candidate], seed, *row) for row in scores]

    rows = chain(
        *run_concurrently(spark, [partial(score_seed, seed) for seed in seeds])
    )
    group_columns = ["name", "alpha", "l1_ratio"]
    schema = f"name string, alpha double, l1_ratio double, seed bigint, {_SCORES}"
    avg_nonzero = F.avg("nonzero").alias("nonzero")
    return (
        summarise_folds(
            create_small_df(spark, rows, schema), [*group_columns, "seed"], avg_nonzero
        )
        .groupBy(*group_columns)
        .agg(
            F.avg("mean_cv_rmse").alias("mean_cv_rmse"),
            F.max("mean_cv_rmse").alias("worst_cv_rmse"),
            F.stddev_samp("mean_cv_rmse").alias("seeds_std"),
            F.avg("oof_rmse").alias("mean_oof_rmse"),
            F.avg("nonzero").alias("mean_nonzero"),
        )
        .withColumnRenamed("name", "candidate")
    )


def outlier_removal_effect(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Train ridge with and without large, low-priced outliers and score both on the same holdout.

    Removing hard-to-predict rows always improves the cross-validation score, so only the holdout
    can show a real gain.
    """
    sold = read_table(spark, data_dir, "homes_sold")
    split_df = with_side(sold, replace(split, remove_outliers=True))
    variants = {
        "outliers_removed": ["development"],
        "outliers_kept": ["development", "removed"],
    }

    def score_variant(variant: str) -> list[tuple]:
        homes = with_fold(split_df.filter(F.col("side").isin(variants[variant])), split)
        designs = build_fold_designs(homes, split.folds)
        ensemble = LinearEnsemble(
            {f: d.model(Ridge().solve(d)) for f, d in designs.items()}
        )
        predictions = ensemble.predict(filter_by_side(split_df, "holdout"), PREDICTION)
        (holdout_rmse,) = predictions.agg(rmse(log_error())).first()
        return [
            (variant, holdout_rmse, *row)
            for row in score_candidates(designs, [Ridge()])
        ]

    rows = chain(
        *run_concurrently(
            spark, [partial(score_variant, variant) for variant in variants]
        )
    )
    scores = create_small_df(
        spark, rows, f"variant string, holdout_rmse double, {_SCORES}"
    )
    return summarise_folds(scores, ["variant", "holdout_rmse"]).selectExpr(
        "variant", "homes AS training_homes", "mean_cv_rmse", "cv_std", "holdout_rmse"
    )


def feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    groups: Mapping[str, Sequence[str]] = DROPPED_GROUPS,
    split: Split = Split(),
) -> DataFrame:
    """Cross-validate ridge with each feature group dropped in turn to find removable groups."""
    folds = range(1, split.folds + 1)
    variants = {
        variant: dict.fromkeys(
            folds, [name for name in FEATURES if name not in dropped]
        )
        for variant, dropped in groups.items()
    }
    return _compare_feature_variants(
        read_development(spark, data_dir, split), split, variants
    )


def engineered_feature_trials(
    spark: SparkSession, data_dir: str, split: Split = Split()
) -> DataFrame:
    """Cross-validate ridge on each feature engineering variant and compare it with the baseline.

    ``gain`` is the baseline RMSE minus the variant RMSE, and ``folds_improved`` counts the folds
    where the variant is better. All preprocessing is fitted on each fold's training rows only.
    """
    with ScratchSpace(spark) as scratch:
        return _evaluate_candidate_features(
            read_development(spark, data_dir, split), split, scratch
        )


def eliminate_weak_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: Split = Split(),
    alpha: float = Ridge.alpha,
) -> DataFrame:
    """Run backward feature elimination with ridge until the cross-validated error increases.

    Every step uses cross-product sums computed in a single pass. Holdout error is reported but
    does not affect selection. The dropped features are published as an experiment settings file.
    """
    split_df = with_side(read_table(spark, data_dir, "homes_sold"), split)
    development = with_fold(filter_by_side(split_df, "development"), split)
    ridge = Ridge(alpha, dropped=())
    recipe = ridge.recipe(development)
    rows = []
    dropped = []
    models_by_step = []
    designs = build_fold_designs(development, split.folds, recipe)
    for step, (name, step_designs) in enumerate(
        _run_backward_elimination(designs, list(recipe.features), ridge)
    ):
        dropped.append(name)
        models_by_step.append(
            {
                fold: design.model(ridge.solve(design))
                for fold, design in step_designs.items()
            }
        )
        num_features = len(recipe.features) - step
        rows += [
            (step, name, num_features, *score)
            for score in score_candidates(step_designs, [ridge])
        ]
    holdout_errors = _compute_holdout_errors(
        filter_by_side(split_df, "holdout"), recipe, models_by_step
    )
    schema = f"step int, dropped_feature string, features int, {_SCORES}"
    steps = (
        summarise_folds(
            create_small_df(spark, rows, schema),
            ["step", "dropped_feature", "features"],
        )
        .drop("folds", "homes")
        .withColumn(
            "holdout_rmse", F.lit(holdout_errors).cast("array<double>")[F.col("step")]
        )
    )
    settings = {"weights": {"ridge": 1}, "parameters": {"ridge": {"alpha": alpha}}}
    settings["parameters"]["ridge"]["dropped"] = dropped[1:]
    with publish(spark, output_dir, "feature_elimination") as run_folder:
        run_folder.write_text("settings.json", json.dumps(settings, indent=2))
        return run_folder.write_summary("steps", steps, "step")


def _run_backward_elimination(
    designs: dict[int, FoldDesign], features: list[str], ridge: Ridge
) -> Iterator[tuple[str | None, dict[int, FoldDesign]]]:
    """Yield ``(None, designs)`` first, then each dropped feature with the reduced designs."""
    yield None, designs
    current_rmse = round(
        fmean(fold.rmse_log for fold in score_candidates(designs, [ridge])), _DECIMALS
    )
    while len(features) > 1:
        errors = [
            design.held_errors_without(features, ridge.alpha)
            for design in designs.values()
        ]
        best_rmse, name = min(
            zip(
                (round(fmean(fold_errors), _DECIMALS) for fold_errors in zip(*errors)),
                features,
            )
        )
        if best_rmse > current_rmse:
            return
        current_rmse, features = best_rmse, [
            feature for feature in features if feature != name
        ]
        designs = {
            fold: design.restricted_to(features) for fold, design in designs.items()
        }
        yield name, designs


def _compute_holdout_errors(
    holdout: DataFrame, recipe: Recipe, candidates: list[dict[int, LinearModel]]
) -> list[float | None]:
    """Compute the holdout log RMSE of each candidate's fold-averaged predictions in one pass."""
    broadcast_candidates = broadcast_with_code(holdout.sparkSession, candidates)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, models in enumerate(broadcast_candidates.value):
                predictions = [
                    model.predict(encode_features(model, batch))
                    for model in models.values()
                ]
                sse = np.square(np.mean(predictions, axis=0) - batch[TARGET]).sum()
                yield pa.record_batch(
                    {"number": [index], "n": [len(batch)], "squares": [sse]}
                )

    rmse_by_candidate = dict(
        holdout.selectExpr(f"ln({PRICE}) AS {TARGET}", *recipe.columns_sql())
        .mapInArrow(sum_squared_errors, "number bigint, n bigint, squares double")
        .groupBy("number")
        .agg(F.expr("sqrt(sum(squares) / sum(n))"))
        .collect()
    )
    return [rmse_by_candidate.get(index) for index in range(len(candidates))]


def _evaluate_candidate_features(
    development: DataFrame, split: Split, scratch: ScratchSpace
) -> DataFrame:
    spark = development.sparkSession
    derived = feature_ideas.DERIVED_NUMERIC_FEATURES
    folds = range(1, split.folds + 1)
    homes = feature_ideas.with_derived_features(spread(development))
    training_df = LINEAR_RECIPE.training_frame(development)
    group_fill_args = "lot_frontage", "neighborhood", split.folds, scratch
    fit_tasks = [
        partial(feature_ideas.with_group_fills, homes, *group_fill_args),
        partial(
            fit_numbers, training_df, LINEAR_RECIPE.numbers, split.folds, QUANTILE_BINS
        ),
    ]
    imputed_df, numeric_stats = run_concurrently(spark, fit_tasks)
    homes = feature_ideas.with_quantile_ranks(
        imputed_df, LINEAR_RECIPE.numbers, numeric_stats, scratch
    )

    def substitute_features(
        columns: Sequence[str], suffix: str
    ) -> dict[int, list[str]]:
        return {
            f: [f"{c}_{suffix}_{f}" if c in columns else c for c in SELECTED_FEATURES]
            for f in folds
        }

    variants = {
        "baseline": dict.fromkeys(folds, SELECTED_FEATURES),
        **{
            name: dict.fromkeys(folds, (*SELECTED_FEATURES, *added))
            for name, added in derived.items()
        },
        "neighborhood_median_fill": substitute_features(["lot_frontage"], "filled"),
        "quantile_scaling": substitute_features(LINEAR_RECIPE.numbers, "rank"),
    }
    return _compare_feature_variants(homes, split, variants, "gain", "folds_improved")


def _sweep_alphas(
    development: DataFrame, split: Split, learner: type, alphas: Sequence[float]
) -> DataFrame:
    scores = score_candidates(
        build_fold_designs(development, split.folds), list(map(learner, alphas))
    )
    rows = [(float(alphas[score.candidate]), *score) for score in scores]
    fold_scores = create_small_df(
        development.sparkSession, rows, f"alpha double, {_SCORES}"
    )
    return summarise_folds(
        fold_scores, ["alpha"], F.avg("nonzero").alias("mean_nonzero")
    )


def _compare_feature_variants(
    homes: DataFrame,
    split: Split,
    variants: Mapping[str, FeaturesByFold],
    *extra_columns: str,
) -> DataFrame:
    """Score ridge on each variant by subsetting a design built once from all variants' features.

    Gains are relative to the first variant.
    """
    all_features = [
        name
        for variant in variants.values()
        for names in variant.values()
        for name in names
    ]
    designs = build_fold_designs(
        homes, split.folds, Recipe(tuple(dict.fromkeys(all_features)))
    )

    def score_variant(features: FeaturesByFold) -> list[FoldScore]:
        restricted = {
            fold: design.restricted_to(features[fold])
            for fold, design in designs.items()
        }
        return list(score_candidates(restricted, [Ridge()]))

    scores = {
        variant: score_variant(features) for variant, features in variants.items()
    }
    baseline = next(iter(scores.values()))
    rows = [
        (
            variant,
            len(variants[variant][score.fold]),
            base_score.rmse_log - score.rmse_log,
            *score,
        )
        for variant in variants
        for score, base_score in zip(scores[variant], baseline)
    ]
    schema = f"variant string, features int, gain double, {_SCORES}"
    summary = summarise_folds(
        create_small_df(homes.sparkSession, rows, schema),
        ["variant", "features"],
        F.avg("gain").alias("gain"),
        F.count_if(F.col("gain") > 0).cast("int").alias("folds_improved"),
    )
    return summary.select(
        "variant", "features", "mean_cv_rmse", "cv_std", "oof_rmse", *extra_columns
    )
