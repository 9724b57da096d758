"""The blending jobs stated directly in DuckDB SQL, which the tests compare them with.

Every candidate is scored on every home here, which is the cost that the jobs avoid.
"""

from hearthmark.plans.saved_predictions_sql import METRIC_COLUMNS, WITH_USABLE

_WITH_ALIGNED = f"""
{WITH_USABLE}, pair AS (
    SELECT id, fold, sale_price, a.prediction_log AS lasso, b.prediction_log AS boost
    FROM oof a JOIN oof b USING (id, fold, sale_price)
    WHERE a.experiment = 'e11_lasso' AND b.experiment = 'e17_boost'
), trio AS (
    SELECT pair.*, prediction_log AS network, 0.4 * lasso + 0.275 * boost + 0.325 * network AS blend
    FROM pair JOIN oof USING (id, fold, sale_price) WHERE experiment = 'e23_network'
), pair_mixes AS (
    SELECT fold, i, 100 - i AS j, i / 100 AS lasso_weight, j / 100 AS boost_weight,
        count(*) AS homes,
        sum((i / 100 * lasso + (100 - i) / 100 * boost - ln(sale_price)) ** 2) AS squares
    FROM (SELECT *, unnest(range(101)) AS i FROM pair) GROUP BY fold, i
), trio_mixes AS (
    SELECT fold, i, j, i / 40 AS lasso_weight, j / 40 AS boost_weight,
        (40 - i - j) / 40 AS network_weight, count(*) AS homes,
        sum(((i * lasso + j * boost + (40 - i - j) * network) / 40 - ln(sale_price)) ** 2)
            AS squares
    FROM (SELECT *, unnest(range(41 - i)) AS j FROM (SELECT *, unnest(range(41)) AS i FROM trio))
    GROUP BY fold, i, j
)"""


def _build_weight_selection_sql(mixes: str, weights: str) -> str:
    return f"""
    {_WITH_ALIGNED}, scored AS (
        SELECT *, sum(homes) OVER mix AS all_homes, sum(squares) OVER mix AS all_squares
        FROM {mixes} WINDOW mix AS (PARTITION BY i, j)
    ), held AS (
        SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY fold
            ORDER BY round(sqrt((all_squares - squares) / (all_homes - homes)), 12), i, j) = 1
    )
    SELECT 'fold_' || fold AS scope, {weights}, homes, sqrt(squares / homes) AS rmse_log FROM held
    UNION ALL BY NAME
    SELECT 'cross_fitted' AS scope, sum(homes)::BIGINT AS homes,
        sqrt(sum(squares) / sum(homes)) AS rmse_log
    FROM held
    UNION ALL BY NAME (
        SELECT 'all' AS scope, {weights}, all_homes::BIGINT AS homes,
            sqrt(all_squares / all_homes) AS rmse_log
        FROM scored ORDER BY round(rmse_log, 12), i, j LIMIT 1
    )"""


RESIDUAL_CORRELATIONS = f"""
{WITH_USABLE}
SELECT a.experiment AS experiment_1, b.experiment AS experiment_2, count(*) AS homes,
    if(var_pop(a.error_log) * var_pop(b.error_log) > 0, corr(a.error_log, b.error_log), NULL)
        AS correlation
FROM oof a JOIN oof b USING (id, sale_price) WHERE a.experiment < b.experiment
GROUP BY a.experiment, b.experiment
"""

BLEND_SAVED_OOF = f"""
{_WITH_ALIGNED}
SELECT id, fold, sale_price, blend AS prediction_log, exp(blend) AS prediction_price,
    blend - ln(sale_price) AS error_log, abs(error_log) AS abs_error_log,
    exp(blend) - sale_price AS error_price
FROM trio
"""

BLEND_COMPONENT_SUMMARY = f"""
{_WITH_ALIGNED}, folds AS (
    SELECT component, weight, fold, count(*) AS n, avg((prediction - ln(sale_price)) ** 2) AS mse
    FROM (
        SELECT *, unnest(['e11_lasso', 'e17_boost', 'e23_network', 'blend']) AS component,
            unnest([0.4, 0.275, 0.325, 1]::DOUBLE[]) AS weight,
            unnest([lasso, boost, network, blend]) AS prediction
        FROM trio
    )
    GROUP BY ALL
)
SELECT component, weight, sum(n)::BIGINT AS homes, avg(sqrt(mse)) AS mean_cv_rmse,
    stddev_pop(sqrt(mse)) AS cv_std, sqrt(sum(n * mse) / sum(n)) AS oof_rmse
FROM folds GROUP BY ALL
"""

BLEND_HOLDOUT_METRICS = f"""
{WITH_USABLE}, components AS (
    SELECT sale_price, unnest(['e11_lasso', 'e17_boost', 'e23_network', 'blend']) AS component,
        unnest([0.4, 0.275, 0.325, 1]::DOUBLE[]) AS weight,
        unnest([a.error_log, b.error_log, c.error_log,
            0.4 * a.error_log + 0.275 * b.error_log + 0.325 * c.error_log]) AS error_log
    FROM holdout a JOIN holdout b USING (id, sale_price) JOIN holdout c USING (id, sale_price)
    WHERE (a.experiment, b.experiment, c.experiment) = ('e11_lasso', 'e17_boost', 'e23_network')
)
SELECT component, weight, {METRIC_COLUMNS}
FROM (
    SELECT *, sale_price * exp(error_log) AS prediction_price,
        prediction_price - sale_price AS error_price
    FROM components
)
GROUP BY component, weight
"""

TWO_MODEL_WEIGHT_GRID = f"""
{_WITH_ALIGNED}
SELECT i::INT AS lasso_step, lasso_weight, boost_weight,
    sqrt(sum(squares) / sum(homes)) AS rmse_log,
    (row_number() OVER (ORDER BY round(rmse_log, 12), i))::INT AS place
FROM pair_mixes GROUP BY i, lasso_weight, boost_weight
"""

THREE_MODEL_WEIGHT_GRID = f"""
{_WITH_ALIGNED}
SELECT i::INT AS lasso_step, j::INT AS boost_step, lasso_weight, boost_weight, network_weight,
    sqrt(sum(squares) / sum(homes)) AS rmse_log,
    (row_number() OVER (ORDER BY round(rmse_log, 12), i, j))::INT AS place
FROM trio_mixes GROUP BY i, j, lasso_weight, boost_weight, network_weight
"""

CROSS_FITTED_PAIR_WEIGHTS = f"""
SELECT * FROM ({_build_weight_selection_sql("pair_mixes", "lasso_weight, boost_weight")}) WHERE scope != 'all'
"""

SELECT_BLEND_FROM_SAVED = _build_weight_selection_sql(
    "trio_mixes", "lasso_weight, boost_weight, network_weight"
)
