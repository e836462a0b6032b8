-- The velocity fields from `pairs`: each payment (id, ts, amount) beside every earlier one that counts for it.
SELECT id,
    min(age) / 1e6 AS gap,
    least(coalesce(gap, 999999), 999999) AS time_since_prev_tx,
    1e0 + count(*) FILTER (age < 3600e6) AS tx_count_1h,
    1e0 + count(*) FILTER (age < 86400e6) AS tx_count_24h,
    amount + coalesce(fsum(earlier_amount ORDER BY earlier_amount) FILTER (age < 3600e6), 0) AS amount_sum_1h,
    amount + coalesce(fsum(earlier_amount ORDER BY earlier_amount) FILTER (age < 86400e6), 0) AS amount_sum_24h,
    (amount + coalesce(fsum(earlier_amount ORDER BY earlier_amount) FILTER (age < 604800e6), 0))
        / (1 + count(*) FILTER (age < 604800e6)) AS amount_avg_7d,
    coalesce(amount / nullif(amount_avg_7d + 1e-6, 0), 0) AS amount_vs_avg_7d
FROM (SELECT *, epoch_us(ts) - epoch_us(earlier_ts) AS age FROM pairs)
GROUP BY id, amount
