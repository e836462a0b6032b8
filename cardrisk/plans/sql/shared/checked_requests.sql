-- Each scoring request once, with its first error and, if it is valid, its values.
WITH checked AS (
    SELECT request_id, ts,
        CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'body'
            WHEN json_type(payload) <> 'OBJECT' THEN 'body'
            WHEN bool_or(name = 'card_id' AND kind NOT IN ('VARCHAR', 'NULL')) THEN 'card_id'
            WHEN count(*) FILTER (name = 'amount' AND number >= 0) = 0 THEN 'amount'
            WHEN bool_or(number IS NULL AND kind <> 'NULL' AND regexp_full_match(name,
                'time_since_prev_tx|(tx_count|amount_sum)_(1h|24h)|amount_avg_7D|amount_vs_avg_7d')) THEN 'velocity'
            WHEN bool_or(number IS NULL AND regexp_full_match(name, 'v([1-9]|1\d|2[0-8])')) THEN 'component'
        END AS error,
        max(text) FILTER (name = 'card_id') AS card_id,
        list_append(list(name ORDER BY name), '') AS names,
        list_append(list(number ORDER BY name), 0) AS numbers
    FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint = '/score') LEFT JOIN $request_fields USING (request_id)
    GROUP BY request_id, ts, payload
),
valid AS (
    SELECT request_id, card_id,
        [numbers[coalesce(list_position(names, 'v' || i), -1)] FOR i IN range(1, 29)] AS v,
        [
            numbers[coalesce(list_position(names, field), -1)]
            FOR field IN ['amount', 'time_since_prev_tx', 'tx_count_1h', 'tx_count_24h', 'amount_sum_1h',
                'amount_sum_24h', 'amount_avg_7D', 'amount_vs_avg_7d']
        ] AS n
    FROM checked WHERE error IS NULL
)
SELECT request_id, ts, error, valid.card_id, n[1] AS amount, n[2] AS time_since_prev_tx, n[3] AS tx_count_1h,
    n[4] AS tx_count_24h, n[5] AS amount_sum_1h, n[6] AS amount_sum_24h, n[7] AS amount_avg_7d,
    n[8] AS amount_vs_avg_7d,
    v[1] AS v1, v[2] AS v2, v[3] AS v3, v[4] AS v4, v[5] AS v5, v[6] AS v6, v[7] AS v7, v[8] AS v8, v[9] AS v9,
    v[10] AS v10, v[11] AS v11, v[12] AS v12, v[13] AS v13, v[14] AS v14, v[15] AS v15, v[16] AS v16, v[17] AS v17,
    v[18] AS v18, v[19] AS v19, v[20] AS v20, v[21] AS v21, v[22] AS v22, v[23] AS v23, v[24] AS v24, v[25] AS v25,
    v[26] AS v26, v[27] AS v27, v[28] AS v28
FROM checked LEFT JOIN valid USING (request_id)
