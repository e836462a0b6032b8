WITH aged AS (
    SELECT *, max(ts) OVER () AS as_of, (epoch_us(as_of) - epoch_us(ts)) / 1e6 AS age FROM transactions_raw
)
SELECT card_id, as_of, max(ts) AS last_ts, least(min(age), 999999) AS seconds_idle,
    count(*) FILTER (age < 3600)::DOUBLE AS tx_count_1h, count(*) FILTER (age < 86400)::DOUBLE AS tx_count_24h,
    coalesce(fsum(amount) FILTER (age < 3600), 0) AS amount_sum_1h,
    coalesce(fsum(amount) FILTER (age < 86400), 0) AS amount_sum_24h,
    coalesce(avg(amount) FILTER (age < 604800), (SELECT median(amount) FROM transactions_raw)) AS amount_avg_7d
FROM aged GROUP BY card_id, as_of
