SELECT date_trunc('hour', ts) AS hour_start, endpoint, count(*) AS n_deliveries,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (endpoint NOT IN ('/metrics', '/health') AND is_valid IS NULL) AS n_rejected,
    n_rejected / n_requests AS rejected_share
FROM api_requests LEFT JOIN (SELECT request_id, true AS is_valid FROM $valid_requests) USING (request_id)
GROUP BY hour_start, endpoint
