WITH served_by AS (
    SELECT request_id AS id,
        if(row_number() OVER (ORDER BY request_id) <= count(*) OVER () // 2, 'v1', 'v2') AS model_version
    FROM api_requests GROUP BY request_id
)
SELECT id, ts, model_version, score, threshold, is_fraud FROM $decided_requests JOIN served_by USING (id, model_version)
