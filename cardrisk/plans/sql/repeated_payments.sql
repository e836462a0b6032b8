SELECT card_id, ts, amount, count(*) AS n_copies, min(id) AS first_id, max(id) AS last_id,
    sum(amount) - amount AS excess_amount
FROM transactions_raw
GROUP BY card_id, ts, amount
HAVING min(id) < max(id)
