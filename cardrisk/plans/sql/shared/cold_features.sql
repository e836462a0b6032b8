WITH payments AS $newest_payments
SELECT * EXCLUDE (gap) REPLACE (coalesce(gap, 0) AS time_since_prev_tx) FROM $with_velocity
