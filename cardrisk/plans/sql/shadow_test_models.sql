WITH matched AS (
    SELECT r.ts::DATE AS day, d.model_version AS live_version, r.model_version AS shadow_version,
        d.id, d.is_fraud AS live, r.is_fraud AS shadow
    FROM $decided_requests r JOIN transactions_scored d
        ON d.card_id IS NOT DISTINCT FROM r.card_id AND d.amount = r.amount
        AND d.ts BETWEEN r.ts AND r.ts + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (PARTITION BY r.id, r.model_version ORDER BY d.ts, d.id) = 1
)
SELECT day, live_version, shadow_version, count(*) AS n_requests,
    count(*) FILTER (shadow AND NOT live) AS newly_flagged, count(*) FILTER (live AND NOT shadow) AS newly_passed,
    count(label) AS n_labelled,
    5e0 * count(*) FILTER (live AND label <> 1) + 200e0 * count(*) FILTER (NOT live AND label = 1) AS cost_live,
    5e0 * count(*) FILTER (shadow AND label <> 1) + 200e0 * count(*) FILTER (NOT shadow AND label = 1) AS cost_shadow
FROM matched LEFT JOIN $verdicts USING (id) GROUP BY ALL
