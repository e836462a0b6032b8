WITH served AS (WITH inputs AS (SELECT * RENAME (request_id AS id) FROM $valid_requests) FROM $input_cells),
rebuilt AS (WITH inputs AS $rebuilt_requests FROM $input_cells)
SELECT field, count(sent.number) AS n_sent, count(id) - count(sent.kind) AS n_absent,
    count(*) FILTER (sent.kind = 'NULL') AS n_null, avg(served.x) AS mean_served,
    avg(rebuilt.x) FILTER (served.x IS NOT NULL) AS mean_rebuilt, avg(abs(served.x - rebuilt.x)) AS mean_abs_diff
FROM unnest(['time_since_prev_tx', 'tx_count_1h', 'tx_count_24h', 'amount_sum_1h', 'amount_sum_24h', 'amount_avg_7D',
    'amount_vs_avg_7d']) fields(field)
LEFT JOIN (served JOIN rebuilt USING (id, feature)) ON feature = lower(field)
LEFT JOIN $request_fields sent ON sent.request_id = id AND sent.name = field
GROUP BY field
