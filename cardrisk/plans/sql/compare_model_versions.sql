WITH inputs AS (FROM features_baseline),
costed AS (
    SELECT *, CASE WHEN is_fraud AND label <> 1 THEN 5e0 WHEN NOT is_fraud AND label = 1 THEN 200 ELSE 0 END AS cost
    FROM $decided
)
SELECT a.label, a.is_fraud AS flagged_v1, b.is_fraud AS flagged_v2, count(*) AS n_rows, avg(a.score) AS mean_score_v1,
    avg(b.score) AS mean_score_v2, sum(a.cost) AS cost_v1, sum(b.cost) AS cost_v2
FROM costed a JOIN costed b USING (id) WHERE a.model_version = 'v1' AND b.model_version = 'v2' GROUP BY ALL
