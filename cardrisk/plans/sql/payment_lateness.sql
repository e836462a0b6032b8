SELECT ts::DATE AS day, count(*) AS n_payments,
    count(*) FILTER (newest > ts) AS n_late,
    count(*) FILTER (newest > ts + INTERVAL 1 HOUR) AS n_over_1h,
    count(*) FILTER (newest > ts + INTERVAL 24 HOURS) AS n_over_24h,
    max(epoch_us(newest) - epoch_us(ts)) / 3600e6 AS max_delay_hours
FROM (SELECT ts, max(ts) OVER (ORDER BY id) AS newest FROM transactions_raw)
GROUP BY day
