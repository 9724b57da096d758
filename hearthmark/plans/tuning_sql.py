"""The jobs on the trial log stated directly in DuckDB SQL, which the tests compare them with."""

_WITH_TRIALS = """
WITH trials AS (
    SELECT *, if(trial_state = 'COMPLETE' AND list_count(fold_scores) = len(fold_scores)
        AND isfinite(list_sum(fold_scores)), fold_scores, NULL) AS scores
    FROM trial_log
    QUALIFY row_number() OVER (PARTITION BY study, trial_no ORDER BY logged_at DESC) = 1
)"""

MERGE_TRIAL_LOG = f"""
{_WITH_TRIALS}
SELECT study, trial_no, trial_state, params_json,
    list_avg(scores) AS mean_cv_rmse, list_stddev_pop(scores) AS cv_std
FROM trials
"""

STUDY_RESUME_PLAN = f"""
{_WITH_TRIALS}, studies AS (
    SELECT study, max(budget) AS wanted, count(DISTINCT settings_json) AS settings
    FROM trial_log GROUP BY study
)
SELECT study, count(*) AS trials,
    count(*) FILTER (trial_state IN ('COMPLETE', 'PRUNED')) AS finished_trials, wanted AS budget,
    CASE WHEN settings > 1 THEN 'refuse' WHEN finished_trials >= wanted THEN 'done'
        ELSE 'resume' END AS verdict,
    CASE verdict WHEN 'resume' THEN wanted - finished_trials WHEN 'done' THEN 0 END
        AS remaining_trials,
    max(trial_no) + 1 AS next_trial_no
FROM trials JOIN studies USING (study)
GROUP BY study, wanted, settings
"""

TRIAL_LEADERBOARD = f"""
{_WITH_TRIALS}, scored AS (
    SELECT *, round(list_avg(scores), 9) AS score FROM trials WHERE scores IS NOT NULL
)
SELECT study, (row_number() OVER (PARTITION BY study ORDER BY score, trial_no))::INT AS place,
    trial_no, params_json, score AS mean_cv_rmse,
    max(score) FILTER (trial_no = 0) OVER (PARTITION BY study) - score AS gain
FROM scored QUALIFY place <= 15
"""

SEARCH_PROGRESS = f"""
{_WITH_TRIALS}
SELECT *, min(mean_cv_rmse) OVER so_far AS best_so_far,
    coalesce(mean_cv_rmse < min(mean_cv_rmse) OVER (
        so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new_best
FROM (
    SELECT study, trial_no, round(list_avg(scores), 9) AS mean_cv_rmse
    FROM trials WHERE scores IS NOT NULL
)
WINDOW so_far AS (PARTITION BY study ORDER BY trial_no)
"""

SEARCH_PARAMETER_EFFECTS = f"""
{_WITH_TRIALS}, settings AS (
    SELECT study, list_avg(scores) AS score, parameter, params_json ->> parameter AS text,
        try_cast(text AS DOUBLE) AS x
    FROM (SELECT *, unnest(json_keys(params_json)) AS parameter FROM trials)
    WHERE scores IS NOT NULL
), ranged AS (
    SELECT *, if(x IS NULL, text, least(3, floor((x - min(x) OVER own) * 4
        / nullif(max(x) OVER own - min(x) OVER own, 0)))::VARCHAR) AS part
    FROM settings WINDOW own AS (PARTITION BY study, parameter)
), centred AS (
    SELECT *, score - avg(score) OVER (PARTITION BY study, parameter, part) AS residual FROM ranged
)
SELECT study, parameter, count(*) AS trials, count(DISTINCT [part]) AS ranges,
    if(count(*) > ranges AND count(*) * var_pop(score) > 1e-12,
        greatest(1 - sum(residual ** 2) / (count(*) - ranges) / var_samp(score), 0), NULL)
        AS explained
FROM centred GROUP BY study, parameter
"""
