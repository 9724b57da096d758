"""DuckDB SQL reference implementations of the model summaries, used to verify them in tests."""

LINEAR_COEFFICIENT_SUMMARY = """
WITH terms (term, feature, weight) AS (
    SELECT '(intercept)', NULL, intercept FROM linear_checkpoints
    UNION ALL
    SELECT n.feature, n.feature, n.weight FROM (SELECT unnest(numbers) AS n FROM linear_checkpoints)
    UNION ALL
    SELECT c.feature || '=' || unnest(c.levels), c.feature, unnest(c.weights)
    FROM (SELECT unnest(categories) AS c FROM linear_checkpoints)
)
SELECT term, feature, count(*)::INT AS fold_count, avg(weight) AS mean_coefficient,
    avg(abs(weight)) AS mean_abs_coefficient, stddev_pop(weight) AS std_coefficient,
    (count(*) FILTER (weight != 0))::INT AS nonzero_folds
FROM terms GROUP BY term, feature
"""

TREE_GAIN_IMPORTANCE = """
WITH shares AS (
    SELECT node.feature AS feature, count(*) AS splits,
        avg(node.gain) / sum(avg(node.gain)) OVER (PARTITION BY fold) AS share
    FROM (SELECT fold, trees_used, unnest(nodes) AS node FROM tree_checkpoints)
    WHERE node.tree <= trees_used AND node.feature IS NOT NULL
    GROUP BY fold, node.feature
), means AS (
    SELECT feature, sum(share) / (SELECT count(*) FROM tree_checkpoints) AS importance,
        sum(splits)::BIGINT AS splits
    FROM shares GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY round(importance, 12) DESC, feature))::INT AS place
FROM means
"""
