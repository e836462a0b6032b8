SELECT d.*, d.ts::DATE AS day, label = 1 AS fraud FROM transactions_scored d JOIN $verdicts USING (id)
