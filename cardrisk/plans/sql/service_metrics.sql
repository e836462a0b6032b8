SELECT 'requests_total' AS metric, tag, count(request_id)::DOUBLE AS value
FROM unnest(['/score', '/metrics']) endpoints(tag) LEFT JOIN $counted_requests ON endpoint = tag GROUP BY tag
UNION ALL
SELECT 'decisions_total', kind::VARCHAR, count(id)
FROM unnest([true, false]) kinds(kind) LEFT JOIN transactions_scored ON is_fraud = kind GROUP BY kind
UNION ALL
SELECT 'latency_bucket', tag, count(id) FROM $buckets LEFT JOIN transactions_scored ON latency_ms <= high GROUP BY tag
UNION ALL SELECT 'last_is_fraud', '', coalesce(last(is_fraud ORDER BY ts, id)::INTEGER, 0) FROM transactions_scored
UNION ALL SELECT 'latency_seconds_sum', '', coalesce(fsum(latency_ms) / 1000, 0) FROM transactions_scored
UNION ALL SELECT 'latency_count', '', count(latency_ms) FROM transactions_scored
