"""The jobs on saved predictions stated in DuckDB SQL, which the tests compare them with."""


def _usable_predictions_sql(table: str) -> str:
    return f"""
    SELECT *, exp(prediction_log) AS prediction_price,
        prediction_log - ln(sale_price) AS error_log, abs(error_log) AS abs_error_log,
        prediction_price - sale_price AS error_price
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM {table})
        QUALIFY count(*) OVER (PARTITION BY experiment, id) = 1
    )
    WHERE sale_price > 0 AND isfinite(prediction_log)"""


WITH_USABLE = f"""
WITH oof AS MATERIALIZED ({_usable_predictions_sql("saved_oof")} AND fold IS NOT NULL),
holdout AS MATERIALIZED ({_usable_predictions_sql("saved_holdout")})"""

EXPORT_PREDICTION_ERRORS = f"""
{WITH_USABLE}
SELECT experiment, id, fold, sale_price, prediction_log, prediction_price, error_log, abs_error_log,
    error_price,
    row_number() OVER (PARTITION BY experiment ORDER BY abs_error_log DESC, id) AS place
FROM oof
"""

METRIC_COLUMNS = """
    count(*) AS homes, sqrt(avg(error_log ** 2)) AS rmse_log,
    avg(abs(error_price)) AS mae, avg(error_price ** 2) AS mse, sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(sale_price), 0) AS r2,
    100 * avg(abs(error_price) / sale_price) AS mape_pct,
    100 * avg(2 * abs(error_price) / (sale_price + prediction_price)) AS smape_pct,
    100 * sum(abs(error_price)) / sum(sale_price) AS wape_pct"""

REGRESSION_METRICS = f"""
{WITH_USABLE}
SELECT experiment, side, {METRIC_COLUMNS}
FROM (
    SELECT *, 'oof' AS side FROM oof UNION ALL BY NAME SELECT *, 'holdout' AS side FROM holdout
)
GROUP BY experiment, side
"""

FOLD_ERROR_SUMMARY = f"""
{WITH_USABLE}
SELECT experiment, fold, count(*) AS homes, sqrt(avg(error_log ** 2)) AS rmse_log,
    avg(abs_error_log) AS mae_log, max(abs_error_log) AS max_abs_error_log
FROM oof GROUP BY experiment, fold
"""

WORST_ERRORS_PER_FOLD = f"""
{WITH_USABLE}
SELECT experiment, fold,
    (row_number() OVER (PARTITION BY experiment, fold ORDER BY abs_error_log DESC, id))::INT
        AS place,
    id, sale_price, prediction_price, error_log
FROM oof QUALIFY place <= 5
"""

WORST_ERRORS_OVERALL = f"""
SELECT experiment, place::INT AS place, id, e.sale_price, prediction_price, error_price,
    abs_error_log, gr_liv_area, overall_qual, sale_condition
FROM ({EXPORT_PREDICTION_ERRORS}) e LEFT JOIN homes_sold USING (id)
WHERE place <= 10
"""

EXPERIMENT_LEADERBOARD = f"""
WITH scores AS (
    SELECT experiment, count(*)::INT AS folds, avg(rmse_log) AS mean_cv_rmse,
        stddev_pop(rmse_log) AS cv_std
    FROM ({FOLD_ERROR_SUMMARY}) GROUP BY experiment
), held AS (
    SELECT experiment, rmse_log AS holdout_rmse FROM ({REGRESSION_METRICS}) WHERE side = 'holdout'
), baseline AS (
    SELECT nullif(mean_cv_rmse, 0) FROM scores WHERE experiment = 'e11_lasso'
)
SELECT *, 100 * ((FROM baseline) - mean_cv_rmse) / (FROM baseline) AS cv_gain_pct,
    (row_number() OVER (ORDER BY round(mean_cv_rmse, 12), experiment))::INT AS place
FROM scores LEFT JOIN held USING (experiment)
"""

SAVED_SPLIT_AUDIT = """
WITH saved AS (
    SELECT experiment, id, fold, true AS is_oof FROM saved_oof
    UNION ALL SELECT experiment, id, NULL, false FROM saved_holdout
), marked AS (
    SELECT *, id IN (SELECT id FROM homes_sold) AS sold,
        count(DISTINCT is_oof) OVER own AS sides, count(DISTINCT fold) OVER own AS folds
    FROM saved WINDOW own AS (PARTITION BY experiment, id)
)
SELECT experiment,
    count(DISTINCT id) FILTER (is_oof) AS oof_ids,
    count(DISTINCT id) FILTER (NOT is_oof) AS holdout_ids,
    count(DISTINCT id) FILTER (sides = 2) AS leaked_ids,
    count(DISTINCT id) FILTER (NOT sold) AS unknown_ids,
    (SELECT count(*) FROM homes_sold) - count(DISTINCT id) FILTER (sold) AS uncovered_ids,
    count(DISTINCT id) FILTER (folds > 1) AS multi_fold_ids,
    list_sort(list(DISTINCT coalesce(fold, 0)) FILTER (is_oof))
        IS NOT DISTINCT FROM [1, 2, 3, 4, 5] AS folds_complete
FROM marked GROUP BY experiment
"""

OOF_ALIGNMENT_AUDIT = """
WITH b AS (SELECT * FROM saved_oof WHERE experiment = 'e11_lasso'),
e AS (
    SELECT *, count(*) OVER (PARTITION BY experiment) AS saved,
        count(*) OVER (PARTITION BY experiment, id) AS copies,
        ln(if(sale_price > 0, sale_price, NULL)) AS truth
    FROM saved_oof
), counts AS (
    SELECT e.experiment, max(saved) AS saved_rows,
        count(DISTINCT e.id) FILTER (copies > 1) AS repeated_ids,
        count(DISTINCT e.id) FILTER (isfinite(e.prediction_log) IS NOT true) AS non_finite_ids,
        count(DISTINCT e.id) FILTER (
            (abs(e.actual_log - truth) <= 1e-10 * (1 + abs(truth))) IS NOT true) AS bad_log_ids,
        (SELECT count(DISTINCT id) FROM b) - count(DISTINCT b.id) AS missing_ids,
        count(DISTINCT e.id) FILTER (b.id IS NULL) AS extra_ids,
        count(DISTINCT b.id) FILTER ((e.fold = b.fold) IS NOT true) AS fold_mismatch_ids,
        count(DISTINCT b.id) FILTER (
            (e.sale_price = b.sale_price) IS NOT true) AS price_mismatch_ids
    FROM e LEFT JOIN b ON e.id = b.id
    GROUP BY e.experiment
)
SELECT *, repeated_ids + non_finite_ids + bad_log_ids + missing_ids + extra_ids
    + fold_mismatch_ids + price_mismatch_ids = 0 AS aligned
FROM counts
"""
