-- Each decision at both of the whole minutes that see it.
SELECT d.*, date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + to_minutes(later) AS eval_ts
FROM transactions_scored d, (VALUES (1), (2)) ticks(later)
