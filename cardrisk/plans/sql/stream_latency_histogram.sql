SELECT model_version, tag AS le_ms, count(*) FILTER (latency_ms <= high) AS bucket_count, count(*) AS latency_count,
    fsum(latency_ms) / 1000 AS latency_seconds_sum
FROM transactions_scored, $buckets WHERE latency_ms IS NOT NULL GROUP BY model_version, tag
