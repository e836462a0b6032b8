SELECT alert, eval_ts, state, severity FROM $alert_states
QUALIFY state <> lag(state, 1, 'inactive') OVER (PARTITION BY alert ORDER BY eval_ts)
