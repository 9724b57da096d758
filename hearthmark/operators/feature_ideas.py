"""Candidate features, to be cross-validated before being added to the standard preprocessing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmark.models.ensemble import to_filled_array
from hearthmark.operators.fold_statistics import FoldPreprocessor
from hearthmark.operators.ordering import exact_quantile, with_cumulative_counts
from hearthmark.operators.recipes import LINEAR_RECIPE, Recipe
from hearthmark.sources.folders import ScratchSpace

# Groups of derived numeric features, each defined as a row-level SQL expression.
DERIVED_NUMERIC_FEATURES = {
    "ages": {
        "house_age": "double(yr_sold) - year_built",
        "remodel_age": "double(yr_sold) - year_remod_add",
        "garage_age": "double(yr_sold) - garage_yr_blt",
    },
    "total_area": {"total_sf": "double(total_bsmt_sf) + first_flr_sf + second_flr_sf"},
    "bathroom_totals": {
        "bathrooms": "half_bath / 2 + full_bath + bsmt_half_bath / 2 + bsmt_full_bath"
    },
    "presence_indicators": {
        "has_basement": "sign(total_bsmt_sf)",
        "has_fireplace": "sign(fireplaces)",
        "has_garage": "sign(garage_area)",
        "has_pool": "sign(pool_area)",
        "has_second_floor": "sign(second_flr_sf)",
        "has_veneer": "sign(mas_vnr_area)",
    },
    "missing_indicators": {"lot_frontage_missing": "int(lot_frontage IS NULL)"},
}


def with_derived_features(homes: DataFrame) -> DataFrame:
    groups = DERIVED_NUMERIC_FEATURES.values()
    return homes.withColumns(
        {name: F.expr(sql) for group in groups for name, sql in group.items()}
    )


def compute_group_medians(
    dev_df: DataFrame, number: str, group: str, folds: int
) -> DataFrame:
    """For each level of ``group``, map each fold to the training-set median of ``number``."""
    counts_df = (
        dev_df.dropna(subset=[number, group])
        .selectExpr(
            group,
            f"{number} AS value",
            f"explode(array_remove(sequence(1, {folds}), fold)) AS model",
        )
        .groupBy(group, "model", "value")
        .agg(F.count("*").alias("homes"))
    )
    return (
        with_cumulative_counts(counts_df, [group, "model"])
        .groupBy(group, "model")
        .agg(exact_quantile(0.5).alias("median"))
        .groupBy(group)
        .agg(F.expr("map_from_entries(collect_list(struct(model, median))) AS medians"))
    )


def with_group_fills(
    homes: DataFrame, number: str, group: str, folds: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``<number>_filled_<fold>`` columns, imputing nulls with each fold's ``group`` median."""
    medians_df = scratch.save(compute_group_medians(homes, number, group, folds))

    def impute_sql(fold: int) -> str:
        return LINEAR_RECIPE.sql(
            number, lambda raw: f"coalesce({raw}, medians[{fold}])"
        )

    imputed_exprs = [
        f"{impute_sql(fold)} AS {number}_filled_{fold}" for fold in range(1, folds + 1)
    ]
    return homes.join(medians_df, group, "left").selectExpr(
        *homes.columns, *imputed_exprs
    )


def with_quantile_ranks(
    homes: DataFrame,
    numeric_cols: Sequence[str],
    preprocessors: dict[int, FoldPreprocessor],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``<feature>_rank_<fold>`` columns: the fraction of that fold's training values below
    the row's value, interpolated between the fitted bin edges."""
    rank_specs = {
        f"{name}_rank_{fold}": (name, preprocessor.numbers[name])
        for fold, preprocessor in preprocessors.items()
        for name in numeric_cols
    }

    @F.arrow_udf(", ".join(f"{name} double" for name in rank_specs))
    def compute_ranks(features: pa.Array) -> pa.Array:
        columns = []
        for feature, stats in rank_specs.values():
            values = features.field(feature)
            ranks = np.interp(
                to_filled_array(values, 0.0),
                stats.edges or [0],
                stats.edge_ranks or [0],
            )
            columns.append(pa.array(ranks, mask=np.asarray(values.is_null())))
        return pa.StructArray.from_arrays(columns, list(rank_specs))

    features_sql = ", ".join(Recipe(tuple(numeric_cols)).columns_sql())
    # Materialise the result, or the optimiser would duplicate the UDF call for every struct field.
    ranked_df = scratch.save(
        homes.withColumn("ranks", compute_ranks(F.expr(f"struct({features_sql})")))
    )
    return ranked_df.selectExpr(*homes.columns, "ranks.*")
