-- Valid requests with velocity fields from the stored payments in place of the callers' own.
WITH requests AS (SELECT request_id AS id, ts, card_id, COLUMNS('^(amount|v\d+)\z') FROM $valid_requests),
pairs AS (
    SELECT r.id, r.ts, r.amount, e.ts AS earlier_ts, e.amount AS earlier_amount
    FROM requests r LEFT JOIN transactions_raw e ON e.card_id = r.card_id AND e.ts <= r.ts
)
SELECT * EXCLUDE (gap) FROM requests JOIN $velocity_of_pairs USING (id)
