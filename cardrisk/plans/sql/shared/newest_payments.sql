SELECT * FROM transactions_raw ORDER BY ts DESC, id DESC LIMIT 20000
