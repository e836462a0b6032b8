-- Payments with the velocity features of the moment they arrived.
WITH pairs AS (
    SELECT p.id, p.ts, p.amount, CASE WHEN e.id <> p.id THEN e.ts END AS earlier_ts, e.amount AS earlier_amount
    FROM transactions_raw p JOIN transactions_raw e ON e.card_id = p.card_id AND e.ts <= p.ts AND e.id <= p.id
)
SELECT * EXCLUDE (gap, amount_avg_7d) FROM transactions_raw JOIN $velocity_of_pairs USING (id)
