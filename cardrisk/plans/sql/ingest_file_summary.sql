WITH headers AS (
    SELECT file_name, max(spelling) FILTER (role = 'class') AS class_column,
        max(spelling) FILTER (role = 'amount') AS amount_column, max(spelling) FILTER (role = 'time') AS time_column,
        count(*) FILTER (role LIKE 'v%')::INTEGER AS n_components
    FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN $csv_roles USING (file_name) GROUP BY file_name
)
SELECT headers.*, count(line_no) AS n_lines, count(line_no) - count(reason) AS n_loaded, count(reason) AS n_rejected,
    avg(label) FILTER (reason IS NULL) AS fraud_rate
FROM headers LEFT JOIN $csv_records USING (file_name) GROUP BY ALL
