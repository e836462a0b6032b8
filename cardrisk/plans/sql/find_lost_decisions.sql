SELECT request_id, ts, card_id, amount FROM $valid_requests r
WHERE NOT EXISTS (
    FROM transactions_scored d
    WHERE d.card_id IS NOT DISTINCT FROM r.card_id AND d.amount = r.amount
        AND d.ts BETWEEN r.ts AND r.ts + INTERVAL 60 SECOND
)
