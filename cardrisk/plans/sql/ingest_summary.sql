SELECT count(*) AS n_rows, avg(label) AS fraud_rate FROM $csv_records WHERE reason IS NULL
