SELECT alert, eval_ts, value, state, severity, summary FROM $alert_states WHERE eval_ts <= last_tick
