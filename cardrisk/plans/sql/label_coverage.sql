SELECT ts::DATE AS day, is_fraud, count(*) AS n_decisions, count(label) AS n_labelled,
    n_labelled / n_decisions AS labelled_share, avg(epoch_us(reported_at) - epoch_us(ts)) / 3600e6 AS mean_wait_hours
FROM transactions_scored LEFT JOIN $verdicts USING (id) GROUP BY day, is_fraud
