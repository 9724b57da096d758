"""DuckDB reference query for the final running metrics, used to test the streaming job."""

RUNNING_METRICS = """
SELECT experiment, neighborhood, count(y) AS scored_rows, count(*) - count(y) AS skipped_rows,
    sqrt(avg((prediction_log - ln(y)) ** 2)) AS rmse_log, avg(abs(exp(prediction_log) - y)) AS mae,
    100 * sum(abs(exp(prediction_log) - y)) / sum(y) AS wape_pct
FROM (
    SELECT *, if(sale_price > 0 AND isfinite(prediction_log), sale_price, NULL) AS y FROM saved_oof
)
GROUP BY experiment, neighborhood
"""
