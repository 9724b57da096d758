"""The preparation jobs stated directly in DuckDB SQL, which the tests compare them with."""

from collections.abc import Iterable

from hearthmark.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SKEWED_FEATURES,
)


def unpivot_sql(table: str, columns: Iterable[str], data_type: str, *keep: str) -> str:
    """A subquery with a row (position, feature, value) per row and column, nulls included."""
    cells = ", ".join(
        f"{{'position': {position}, 'feature': '{name}', 'value': {name}::{data_type}}}"
        for position, name in enumerate(columns)
    )
    return f"(SELECT {', '.join([*keep, f'unnest([{cells}], recursive := true)'])} FROM {table})"


def label_structural_nulls_sql(table: str) -> str:
    """A subquery with the structural nulls of a table of homes labelled."""
    no_garage = "CASE WHEN garage_cars = 0 AND garage_area = 0 THEN 'NoGarage' END"
    no_basement = "CASE WHEN total_bsmt_sf = 0 THEN 'NoBasement' END"
    return f"""(SELECT * REPLACE (
        coalesce(pool_qc, CASE WHEN pool_area = 0 THEN 'NoPool' END) AS pool_qc,
        coalesce(fireplace_qu, CASE WHEN fireplaces = 0 THEN 'NoFireplace' END) AS fireplace_qu,
        coalesce(garage_type, {no_garage}) AS garage_type,
        coalesce(garage_finish, {no_garage}) AS garage_finish,
        coalesce(garage_qual, {no_garage}) AS garage_qual,
        coalesce(garage_cond, {no_garage}) AS garage_cond,
        coalesce(bsmt_qual, {no_basement}) AS bsmt_qual,
        coalesce(bsmt_cond, {no_basement}) AS bsmt_cond,
        coalesce(bsmt_exposure, {no_basement}) AS bsmt_exposure,
        coalesce(bsmt_fin_type1, {no_basement}) AS bsmt_fin_type1,
        coalesce(bsmt_fin_type2, {no_basement}) AS bsmt_fin_type2,
        coalesce(alley, 'NoAlley') AS alley,
        coalesce(fence, 'NoFence') AS fence,
        coalesce(misc_feature, 'NoMiscFeature') AS misc_feature
    ) FROM {table})"""


_WITH_SPLIT = """
WITH sides AS (
    SELECT *, CASE
        WHEN row_number() OVER (ORDER BY md5('12648430:' || id), id) <= ceil(count(*) OVER () / 5)
            THEN 'holdout'
        WHEN gr_liv_area > 4000 AND sale_price < 300000 THEN 'removed'
        ELSE 'development' END AS side
    FROM homes_sold
), development AS (
    SELECT *, (ntile(5) OVER (ORDER BY md5('12648430:' || id), id))::INT AS fold
    FROM sides WHERE side = 'development'
), training AS (
    SELECT * EXCLUDE (fold), ln(sale_price) AS log_price, model::INT AS fold
    FROM (SELECT *, unnest(range(1, 6)) AS model FROM development) AS copies
    WHERE model != copies.fold
)"""

HOLDOUT_SPLIT = f"{_WITH_SPLIT} SELECT id, side FROM sides"

ASSIGN_FOLDS = f"{_WITH_SPLIT} SELECT id, fold FROM development"

REMOVE_LISTED_OUTLIERS = """
SELECT list_name,
    count(DISTINCT l.id) AS listed_ids,
    count(DISTINCT l.id) FILTER (h.id IS NULL) AS missing_ids,
    if(missing_ids = 0, 'applied', 'refused') AS verdict,
    (SELECT count(*) FROM homes_sold) AS homes_before,
    if(missing_ids = 0, (SELECT count(*) FROM homes_sold) - listed_ids, NULL) AS homes_after
FROM outlier_lists l LEFT JOIN homes_sold h ON l.id = h.id
GROUP BY list_name
"""

FILL_STRUCTURAL_MISSING = f"""
SELECT id, pool_qc, fireplace_qu, garage_type, garage_finish, garage_qual, garage_cond, bsmt_qual,
    bsmt_cond, bsmt_exposure, bsmt_fin_type1, bsmt_fin_type2, alley, fence, misc_feature
FROM {label_structural_nulls_sql("homes_sold")}
"""

ENCODE_QUALITY_RANKS = f"""
SELECT id,
    list_position(['Po', 'Fa', 'TA', 'Gd', 'Ex'], exter_qual) AS exter_qual_rank,
    list_position(['Po', 'Fa', 'TA', 'Gd', 'Ex'], kitchen_qual) AS kitchen_qual_rank,
    list_position(['NoBasement', 'Po', 'Fa', 'TA', 'Gd', 'Ex'], bsmt_qual) - 1 AS bsmt_qual_rank,
    list_position(['NoGarage', 'Unf', 'RFn', 'Fin'], garage_finish) - 1 AS garage_finish_rank
FROM {label_structural_nulls_sql("homes_sold")}
"""

FOLD_NUMERIC_STATISTICS = f"""
{_WITH_SPLIT}, logged AS (
    SELECT fold, feature, if(feature IN {SKEWED_FEATURES}, ln(1 + value), value) AS x
    FROM {unpivot_sql("training", [*NUMERIC_FEATURES, "log_price"], "DOUBLE", "fold")}
), fills AS (
    SELECT fold, feature, coalesce(median(x), 0) AS fill FROM logged GROUP BY ALL
)
SELECT fold, feature, count(*) - count(x) AS missing_count, fill, avg(coalesce(x, fill)) AS center,
    if(min(x) < max(x), stddev_pop(coalesce(x, fill)), 1) AS spread
FROM logged JOIN fills USING (fold, feature)
GROUP BY fold, feature, fill
"""

FOLD_CATEGORY_VOCABULARY = f"""
{_WITH_SPLIT}
SELECT fold, feature, value AS level_name, count(*) AS homes,
    if(value = 'Unknown', 0, count(*) FILTER (value != 'Unknown') OVER sorted)::INT AS level_index,
    row_number() OVER sorted = 1 AS is_first,
    row_number() OVER (PARTITION BY fold, feature ORDER BY count(*) DESC, value) = 1 AS is_mode
FROM {unpivot_sql(label_structural_nulls_sql("training"), CATEGORICAL_FEATURES, "VARCHAR", "fold")}
WHERE value IS NOT NULL
GROUP BY fold, feature, value
WINDOW sorted AS (PARTITION BY fold, feature ORDER BY value)
"""

SCORING_INPUT_AUDIT = f"""
{_WITH_SPLIT}, seen AS (
    SELECT DISTINCT feature, value, true AS seen
    FROM {unpivot_sql(label_structural_nulls_sql("development"), CATEGORICAL_FEATURES, "VARCHAR")}
), cells AS (
    SELECT feature, value, if(feature IN {CATEGORICAL_FEATURES} AND seen IS NULL, value, NULL) AS unseen
    FROM {unpivot_sql(label_structural_nulls_sql("homes_unpriced"), FEATURES, "VARCHAR")}
    LEFT JOIN seen USING (feature, value)
)
SELECT feature, count(*) - count(value) AS missing_count,
    count(DISTINCT unseen) AS unseen_levels, count(unseen) AS unseen_count
FROM cells GROUP BY feature
"""
