-- The model inputs of the rows of `inputs`, one per row.
SELECT id, feature, x FROM inputs
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^(amount|v\d|time_since|tx_count)')))
