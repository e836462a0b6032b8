SELECT alert, min(eval_ts) AS pending_at, min(eval_ts) FILTER (state = 'firing') AS fired_at,
    max(eval_ts) + INTERVAL 1 MINUTE AS resolved_at, max(value) AS peak_value
FROM $alert_states WHERE breach GROUP BY alert, run HAVING count(*) > 1
