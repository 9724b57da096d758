"""DuckDB SQL reference implementations of the exploration jobs, used to verify them in tests."""

from hearthmark.plans.exploration import HISTOGRAM_NUMBERS, REVIEW_COLUMNS
from hearthmark.plans.preparation_sql import label_structural_nulls_sql, unpivot_sql
from hearthmark.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


def _skewness_sql(value: str) -> str:
    return f"if(count({value}) < 3, NULL, if(min({value}) = max({value}), 0, skewness({value})))"


_CORRELATION = "if(regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0, corr(y, x), NULL)"

COLUMN_OVERVIEW = f"""
SELECT column_name AS feature, if(column_type = 'VARCHAR', 'category', 'number') AS kind,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' END AS type,
    (SELECT count(*) FROM homes_sold) AS homes
FROM (DESCRIBE homes_sold) WHERE column_name IN {FEATURES}
"""

DUPLICATE_COUNTS = """
SELECT scope, (SELECT count(*) FROM homes_sold) - kinds AS duplicates
FROM (
    SELECT 'full_row' AS scope, count(*) AS kinds FROM (SELECT DISTINCT * FROM homes_sold)
    UNION ALL
    SELECT 'without_id', count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM homes_sold)
    UNION ALL
    SELECT 'features_only', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (id, sale_price) FROM homes_sold)
)
"""

FEATURE_DOMINANCE = f"""
SELECT feature, count(*) AS distinct_values,
    first(value ORDER BY homes DESC, value NULLS FIRST) AS most_frequent,
    100 * max(homes) / sum(homes) AS dominant_pct,
    CASE WHEN distinct_values = 1 THEN 'constant' WHEN dominant_pct >= 95 THEN 'near_constant'
        ELSE 'varied' END AS verdict
FROM (
    SELECT feature, value, count(*) AS homes
    FROM {unpivot_sql("homes_sold", FEATURES, "VARCHAR")} GROUP BY ALL
)
GROUP BY feature
"""

MISSING_VALUE_PROFILE = f"""
SELECT feature, if(feature IN {NUMERIC_FEATURES}, 'number', 'category') AS kind,
    count(*) - count(raw.value) AS missing_count,
    count(*) FILTER (raw.value IS NULL AND (filled.value IS NOT NULL
        OR feature = 'garage_yr_blt' AND garage_cars = 0 AND garage_area = 0)) AS structural_count,
    missing_count - structural_count AS unknown_count,
    100 * missing_count / count(*) AS missing_pct,
    100 * unknown_count / count(*) AS unknown_pct
FROM {unpivot_sql("homes_sold", FEATURES, "VARCHAR", "id", "garage_cars", "garage_area")} AS raw
JOIN {unpivot_sql(label_structural_nulls_sql("homes_sold"), FEATURES, "VARCHAR", "id")} AS filled USING (id, feature)
GROUP BY feature
"""

UNEXPLAINED_MISSING_ROWS = """
SELECT id, finding, bsmt_qual, bsmt_exposure, total_bsmt_sf, mas_vnr_type, mas_vnr_area
FROM (
    SELECT *, 'basement' AS finding FROM homes_sold
    WHERE bsmt_exposure IS NULL AND total_bsmt_sf > 0
    UNION ALL
    SELECT *, 'veneer' FROM homes_sold WHERE mas_vnr_type IS NULL OR mas_vnr_area IS NULL
)
"""

CATEGORY_VALUE_COUNTS = f"""
SELECT feature, value AS level_name, count(*) AS homes
FROM {unpivot_sql("homes_sold", CATEGORICAL_FEATURES, "VARCHAR")} GROUP BY ALL
"""

NUMERIC_PROFILE = f"""
SELECT feature, count(DISTINCT value) AS distinct_values, min(value) AS minimum,
    count(*) - count(value) AS missing_count,
    100 * count(*) FILTER (value = 0) / count(*) AS zero_pct,
    {_skewness_sql("raw")} AS skewness, {_skewness_sql("logged")} AS log_skewness
FROM (
    SELECT *, value - avg(value) OVER own AS raw,
        1000 * (ln(1 + value) - avg(ln(1 + value)) OVER own) AS logged
    FROM {unpivot_sql("homes_sold", NUMERIC_FEATURES, "INT")}
    WINDOW own AS (PARTITION BY feature)
)
GROUP BY feature
"""

TARGET_DISTRIBUTION = f"""
WITH prices AS (
    SELECT 'raw' AS scaling, sale_price::DOUBLE AS x FROM homes_sold
    UNION ALL SELECT 'log', ln(sale_price) FROM homes_sold
), summary AS (
    SELECT scaling, count(*) AS homes, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
        quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS maximum, {_skewness_sql("x")} AS skewness,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM prices GROUP BY scaling
)
SELECT summary.*,
    count(*) FILTER (x < lower_fence) AS low_outliers,
    count(*) FILTER (x > upper_fence) AS high_outliers,
    if(scaling = 'raw', lower_fence, exp(lower_fence)) AS lower_fence_price,
    if(scaling = 'raw', upper_fence, exp(upper_fence)) AS upper_fence_price
FROM summary JOIN prices USING (scaling)
GROUP BY ALL
"""

PRICE_OUTLIER_ROWS = f"""
SELECT id, if(ln(sale_price) < q1, 'low', 'high') AS direction, sale_price,
    {", ".join(REVIEW_COLUMNS)}
FROM (
    SELECT *, quantile_cont(ln(sale_price), 0.25) OVER () AS q1,
        quantile_cont(ln(sale_price), 0.75) OVER () AS q3
    FROM homes_sold
)
WHERE ln(sale_price) NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
"""

LARGE_HOME_REVIEW = f"""
SELECT id, sale_price, sale_price / gr_liv_area AS price_per_sqft,
    sale_price < 300000 AS suspicious, {", ".join(REVIEW_COLUMNS)}
FROM homes_sold WHERE gr_liv_area > 4000
"""

DISTRIBUTION_HISTOGRAMS = f"""
WITH recorded AS (
    SELECT * FROM {unpivot_sql("homes_sold", HISTOGRAM_NUMBERS, "DOUBLE")} WHERE value IS NOT NULL
), scaled AS (
    SELECT feature, 'raw' AS scaling, value AS x FROM recorded
    UNION ALL
    SELECT feature, 'log', ln(value + if(feature = 'sale_price', 0, 1)) FROM recorded
    WHERE value >= 0
), ranges AS (
    SELECT feature, scaling, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS low, max(x) + margin AS high
    FROM scaled GROUP BY feature, scaling
), bins AS (
    SELECT feature, scaling, bin_no::INT AS bin_no,
        low + (high - low) * (bin_no - 1) / 30 AS lower_edge,
        low + (high - low) * bin_no / 30 AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS bin_no FROM ranges)
)
SELECT bins.*, count(*) FILTER (x >= lower_edge AND (x < upper_edge OR bin_no = 30)) AS homes
FROM bins JOIN scaled USING (feature, scaling)
GROUP BY ALL
"""

SALE_TERMS_CROSSTAB = """
WITH counts AS (
    SELECT sale_type, sale_condition, count(*) AS homes
    FROM homes_sold WHERE sale_type IS NOT NULL AND sale_condition IS NOT NULL
    GROUP BY CUBE (sale_type, sale_condition)
), zeros AS (
    SELECT sale_type, unnest((SELECT list(DISTINCT sale_condition) FROM counts)), 0 FROM counts
)
SELECT sale_type, sale_condition, max(homes) AS homes
FROM (FROM counts UNION ALL FROM zeros) GROUP BY ALL
"""

SALE_TERMS_PRICE_SUMMARY = """
SELECT sale_type, sale_condition, count(*) AS homes,
    median(sale_price::DOUBLE) AS median_price, avg(sale_price) AS mean_price
FROM homes_sold WHERE sale_type IS NOT NULL AND sale_condition IS NOT NULL
GROUP BY ALL
"""

CATEGORY_BOX_STATS = """
WITH cells AS (
    SELECT ln(sale_price) AS x,
        unnest(['neighborhood', 'exter_qual', 'kitchen_qual', 'bsmt_qual', 'garage_finish'])
            AS feature,
        unnest([neighborhood, exter_qual, kitchen_qual, coalesce(bsmt_qual, 'NoBasement'),
            coalesce(garage_finish, 'NoGarage')]) AS level_name,
        unnest([[neighborhood], ['Po', 'Fa', 'TA', 'Gd', 'Ex'], ['Po', 'Fa', 'TA', 'Gd', 'Ex'],
            ['NoBasement', 'Po', 'Fa', 'TA', 'Gd', 'Ex'], ['NoGarage', 'Unf', 'RFn', 'Fin']])
            AS listed
    FROM homes_sold
), boxed AS (
    SELECT *, list_position(listed, level_name) AS grade, quantile_cont(x, 0.25) OVER box AS q1,
        median(x) OVER box AS median, quantile_cont(x, 0.75) OVER box AS q3
    FROM cells WHERE level_name IS NOT NULL AND list_contains(listed, level_name)
    WINDOW box AS (PARTITION BY feature, level_name)
)
SELECT feature, level_name,
    (row_number() OVER (PARTITION BY feature ORDER BY grade, round(median, 9), level_name))::INT
        AS place,
    count(*) AS homes, q1, median, q3,
    min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
    max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS high_whisker
FROM boxed GROUP BY feature, level_name, grade, q1, median, q3
"""

CATEGORY_ETA_SQUARED = f"""
SELECT *, (row_number() OVER (ORDER BY round(eta_squared, 9) DESC, feature))::INT AS place
FROM (
    SELECT feature, var_pop(level_mean) / nullif(var_pop(y), 0) AS eta_squared,
        count(DISTINCT [value]) AS distinct_values
    FROM (
        SELECT *, avg(y) OVER (PARTITION BY feature, coalesce(value, 'Missing')) AS level_mean
        FROM {unpivot_sql("homes_sold", CATEGORICAL_FEATURES, "VARCHAR", "ln(sale_price) AS y")}
    )
    GROUP BY feature
)
"""

CATEGORY_PAIR_ASSOCIATION = f"""
WITH cells AS (
    SELECT id, position, feature, coalesce(value, 'Missing') AS level,
        count(*) OVER (PARTITION BY feature, coalesce(value, 'Missing')) AS total,
        count(*) OVER (PARTITION BY feature) AS n
    FROM {unpivot_sql("homes_sold", CATEGORICAL_FEATURES, "VARCHAR", "id")}
), observed AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, a.level AS level_1, b.level AS level_2,
        a.n, a.total * b.total / a.n AS expected, count(*) AS homes
    FROM cells a JOIN cells b ON a.id = b.id AND a.position < b.position
    GROUP BY ALL
), corrected AS (
    SELECT feature_1, feature_2, count(DISTINCT level_1) - 1 AS r, count(DISTINCT level_2) - 1 AS c,
        sum((homes - expected) ** 2 / expected) + n - sum(expected) AS chi2,
        chi2 / n - r * c / (n - 1) AS a, least(r - r * r / (n - 1), c - c * c / (n - 1)) AS b,
        if(n > 1 AND a > 0 AND b > 0, sqrt(a / b), 0) AS cramers_v
    FROM observed GROUP BY feature_1, feature_2, n
)
SELECT feature_1, feature_2, cramers_v,
    (row_number() OVER (ORDER BY round(cramers_v, 9) DESC, feature_1, feature_2))::INT AS place
FROM corrected
"""

NUMERIC_TARGET_CORRELATION = f"""
SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature))::INT AS place
FROM (
    SELECT feature, count(x) AS homes, {_CORRELATION} AS correlation
    FROM (
        SELECT feature, value AS x, y
        FROM {unpivot_sql("homes_sold", NUMERIC_FEATURES, "DOUBLE", "ln(sale_price) AS y")}
    )
    GROUP BY feature
)
"""

TOP_CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT id, feature, value FROM {unpivot_sql("homes_sold", NUMERIC_FEATURES, "DOUBLE", "id")}
    WHERE feature IN (SELECT feature FROM ({NUMERIC_TARGET_CORRELATION}) WHERE place <= 15)
    UNION ALL SELECT id, 'log_price', ln(sale_price) FROM homes_sold
)
SELECT feature_1, feature_2, count(x + y) AS homes, {_CORRELATION} AS correlation
FROM cells a (id, feature_1, x) JOIN cells b (id, feature_2, y) USING (id)
GROUP BY feature_1, feature_2
"""
