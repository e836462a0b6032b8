-- The rows of `payments` with their velocity fields.
WITH pairs AS (
    SELECT p.id, p.ts, p.amount,
        CASE WHEN e.id <> p.id THEN e.ts END AS earlier_ts, e.amount AS earlier_amount
    FROM payments p JOIN payments e ON e.card_id = p.card_id AND e.ts <= p.ts
    WHERE e.ts < p.ts OR e.id <= p.id
)
SELECT * FROM payments JOIN $velocity_of_pairs USING (id)
