SELECT * FROM $tick_metrics
