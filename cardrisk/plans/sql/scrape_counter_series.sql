SELECT time_bucket(INTERVAL 5 SECOND, ts - INTERVAL 1 MICROSECOND) + INTERVAL 5 SECOND AS scrape_ts,
    count(*) FILTER (is_fraud) OVER so_far AS fraud_total, count(*) FILTER (NOT is_fraud) OVER so_far AS legit_total,
    count(latency_ms) OVER so_far AS latency_count,
    coalesce(sum(latency_ms) OVER so_far, 0) / 1000 AS latency_seconds_sum,
    is_fraud::DOUBLE AS last_is_fraud
FROM transactions_scored
WINDOW so_far AS (ORDER BY ts, id)
QUALIFY row_number() OVER (PARTITION BY scrape_ts ORDER BY ts DESC, id DESC) = 1
