"""Build model feature tables, preprocessing each home with statistics fitted on the other folds."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmark.functions.columns import array_sql, choice_sql, name_at, quoted
from hearthmark.operators import recipes
from hearthmark.operators.fold_statistics import (
    FoldPreprocessor,
    fit_numbers,
    count_training_levels,
    require_varying_target,
    build_vocabulary,
)
from hearthmark.operators.ordering import top_per_group
from hearthmark.operators.profiling import melt
from hearthmark.operators.recipes import TARGET, Recipe
from hearthmark.runtime import checkpoint_dataframe, run_concurrently, spread
from hearthmark.schema import KEY

MAX_INLINED_LEVELS = 128


def with_level_codes(
    homes: DataFrame,
    categories: Sequence[str],
    vocabulary_df: DataFrame,
    num_folds: int,
) -> DataFrame:
    """Add ``codes``: each category's level code from the fold's vocabulary, or 0 if not found.

    ``vocabulary_df`` has columns (fold, feature, level_name, homes, code) and can be any size. Each
    feature's most frequent levels are inlined in the query plan as map literals. A join is used
    only if there are more levels; those are rare, so they cannot skew it.
    """
    sort_cols = [F.desc("homes"), "level_name"]
    top_levels = top_per_group(
        vocabulary_df, ["fold", "feature"], sort_cols, MAX_INLINED_LEVELS
    ).collect()
    inlined_codes = defaultdict(dict)
    for row in sorted(top_levels, key=lambda row: row.place):
        inlined_codes[row.feature, row.fold][row.level_name] = row.code

    def build_lookup_sql(name: str) -> str:
        fold_maps = [inlined_codes[name, fold] for fold in range(1, num_folds + 1)]
        return f"try_element_at({choice_sql(fold_maps, 'map<string, int>', 'fold')}, {quoted(name)})"

    high_cardinality_cols = sorted(
        {row.feature for row in top_levels if row.place == MAX_INLINED_LEVELS}
    )
    encoded_df = spread(homes).withColumn(
        "codes", F.expr(array_sql(map(build_lookup_sql, categories)))
    )
    if not high_cardinality_cols:
        return encoded_df.withColumn(
            "codes", F.expr("transform(codes, code -> coalesce(code, 0))")
        )
    rare_codes_df = (
        melt(encoded_df, categories, [KEY, "fold", "codes"])
        .withColumn("feature", name_at(categories, "position"))
        .filter(
            F.col("feature").isin(high_cardinality_cols)
            & F.expr("codes[position] IS NULL")
        )
        .withColumnRenamed("value", "level_name")
        .join(vocabulary_df, ["fold", "feature", "level_name"])
        .groupBy(KEY)
        .agg(F.expr("map_from_entries(collect_list(struct(position, code))) AS rare"))
    )
    merged_codes_sql = (
        "transform(codes, (code, i) -> coalesce(code, try_element_at(rare, i), 0))"
    )
    return (
        encoded_df.join(rare_codes_df, KEY, "left")
        .withColumn("codes", F.expr(merged_codes_sql))
        .drop("rare")
    )


def linear_features(development_df: DataFrame, num_folds: int) -> DataFrame:
    """Standardise numeric features and one-hot encode categoricals, dropping each first level.

    Indicators are named 'feature=level'. Feature names never contain '=', so the text before the
    first '=' identifies the source feature.
    """
    recipe = recipes.LINEAR_RECIPE
    prepared_df = recipe.training_frame(development_df)

    def fit_levels() -> tuple[DataFrame, DataFrame, list]:
        counts_df = checkpoint_dataframe(
            count_training_levels(prepared_df, recipe.categories, num_folds)
        )
        summary_df = counts_df.groupBy("fold", "feature").agg(
            F.min("level_name").alias("first"),
            F.min(F.struct(-F.col("homes"), "level_name"))["level_name"].alias("mode"),
        )
        return counts_df, summary_df, summary_df.collect()

    preprocessors, (counts_df, summary_df, summary_rows) = run_concurrently(
        development_df.sparkSession,
        [lambda: fit_numbers(prepared_df, recipe.numbers, num_folds), fit_levels],
    )
    modes = {(row.feature, row.fold): row.mode for row in summary_rows}

    def build_impute_sql(name: str) -> str:
        mode = choice_sql(
            [modes.get((name, fold)) for fold in preprocessors], "string", "fold"
        )
        return f"coalesce({name}, {mode}) AS {name}"

    scaled_cols = [
        f"{_standardised_sql(name, preprocessors)} AS {name}" for name in recipe.numbers
    ]
    imputed_df = prepared_df.selectExpr(
        KEY, "fold", *scaled_cols, *map(build_impute_sql, recipe.categories)
    )
    levels_df = counts_df.join(summary_df, ["fold", "feature"]).filter(
        "level_name != first"
    )
    return _with_indicators(imputed_df, recipe, levels_df, num_folds)


def forest_features(development_df: DataFrame, num_folds: int) -> DataFrame:
    """Fill numeric nulls with -1 and one-hot encode every level seen in training."""
    prepared_df = recipes.FOREST_RECIPE.training_frame(development_df)
    levels_df = checkpoint_dataframe(
        count_training_levels(prepared_df, recipes.FOREST_RECIPE.categories, num_folds)
    )
    return _with_indicators(prepared_df, recipes.FOREST_RECIPE, levels_df, num_folds)


def boosting_features(development_df: DataFrame, num_folds: int) -> DataFrame:
    """Fill numeric nulls with the training minimum minus 1 and leave categoricals unencoded."""
    recipe = recipes.BOOSTING_RECIPE
    prepared_df = recipe.training_frame(development_df)
    preprocessors = fit_numbers(prepared_df, recipe.numbers, num_folds)

    def build_impute_sql(name: str) -> str:
        fill_values = [
            (preprocessor.numbers[name].least or 0.0) - 1
            for preprocessor in preprocessors.values()
        ]
        return (
            f"coalesce({name}, {choice_sql(fill_values, 'double', 'fold')}) AS {name}"
        )

    categories_sql = f"{array_sql(recipe.categories)} AS categories"
    return prepared_df.selectExpr(
        KEY, "fold", *map(build_impute_sql, recipe.numbers), categories_sql
    )


def network_features(development_df: DataFrame, num_folds: int) -> DataFrame:
    """Standardise numeric features and the target, and index levels (0 for missing or unseen)."""
    recipe = recipes.NETWORK_RECIPE
    prepared_df = recipe.training_frame(development_df)

    def index_levels() -> DataFrame:
        vocabulary_df = build_vocabulary(prepared_df, recipe.categories, num_folds)
        level_codes_df = vocabulary_df.withColumnRenamed("level_index", "code")
        return with_level_codes(
            prepared_df, recipe.categories, level_codes_df, num_folds
        )

    preprocessors, indexed_df = run_concurrently(
        development_df.sparkSession,
        [lambda: fit_numbers(prepared_df, recipe.numbers, num_folds), index_levels],
    )
    require_varying_target(preprocessors)
    return indexed_df.selectExpr(
        KEY,
        "fold",
        f"{array_sql(_standardised_sql(name, preprocessors) for name in recipe.numbers)} AS numbers",
        "codes AS categories",
        f"{_standardised_sql(TARGET, preprocessors)} AS scaled_target",
    )


def _standardised_sql(name: str, preprocessors: dict[int, FoldPreprocessor]) -> str:
    fold_stats = [
        p.target if name == TARGET else p.numbers[name] for p in preprocessors.values()
    ]
    fill, center, scale = (
        choice_sql(values, "double", "fold")
        for values in zip(*(stats.scaling for stats in fold_stats))
    )
    return f"(coalesce({name}, {fill}) - {center}) / {scale}"


def _with_indicators(
    homes: DataFrame, recipe: Recipe, levels_df: DataFrame, num_folds: int
) -> DataFrame:
    """Return numeric features, sorted active ``indicators`` and the fold's feature ``width``."""
    encoded_df = with_level_codes(
        homes, recipe.categories, levels_df.withColumn("code", F.lit(1)), num_folds
    )
    levels_sql = array_sql(f"'{name}=' || {name}" for name in recipe.categories)
    indicators_sql = (
        f"zip_with({levels_sql}, codes, (name, code) -> if(code > 0, name, NULL))"
    )
    # Safe to broadcast: one row per fold.
    counts_df = F.broadcast(levels_df.groupBy("fold").count())
    return encoded_df.join(counts_df, "fold", "left").selectExpr(
        KEY,
        "fold",
        *recipe.numbers,
        f"sort_array(array_compact({indicators_sql})) AS indicators",
        f"int({len(recipe.numbers)} + coalesce(count, 0)) AS width",
    )
