SELECT id, card_id, ts, amount, row_number() OVER (ORDER BY card_id, ts, id) AS card_position,
    row_number() OVER (ORDER BY ts, id) AS time_position
FROM transactions_raw
