WITH payments AS (FROM transactions_raw) SELECT * EXCLUDE (gap, amount_avg_7d) FROM $with_velocity
