WITH dated AS (
    SELECT *, ts::DATE AS day, {'version': model_version, 'day': day} AS grp,
        day = min(ts::DATE) OVER (PARTITION BY model_version) AS is_first
    FROM transactions_scored
),
days AS (SELECT grp, avg(score) AS mean_score, avg(is_fraud::INTEGER) AS flagged_share FROM dated GROUP BY grp),
samples AS (
    SELECT grp, true AS is_current, score AS x FROM dated
    UNION ALL
    SELECT days.grp, false, score
    FROM days JOIN dated ON is_first AND days.grp.version IS NOT DISTINCT FROM model_version
)
SELECT grp.version AS model_version, grp.day, n_current AS n_decisions, mean_score, flagged_share, drift_score,
    drift_score >= 0.1 AS drifted
FROM days JOIN $numeric_tests USING (grp)
