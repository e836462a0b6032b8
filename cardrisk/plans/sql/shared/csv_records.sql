-- Every non-empty line after a header, with its values and the reason, if any, why it cannot be loaded.
WITH cells AS $csv_cells,
roles AS $csv_roles,
widths AS (SELECT file_name, line_no, count(*) AS width FROM cells GROUP BY ALL),
picked AS (
    SELECT l.file_name, l.line_no, l.line,
        count(*) FILTER (role = 'class') > 0 AS has_class,
        count(*) FILTER (role = 'amount') > 0 AS has_amount,
        max(spelling) FILTER (role = 'time') AS time_column,
        max(text) FILTER (role = 'time') AS time_text,
        max(number) FILTER (role = 'time') AS seconds,
        TRY_CAST(trunc(max(number) FILTER (role = 'class')) AS INTEGER) AS label,
        max(number) FILTER (role = 'amount') AS amount,
        list({'role': role, 'number': number}) AS found
    FROM csv_lines l
    LEFT JOIN roles r ON r.file_name = l.file_name
    LEFT JOIN cells c ON c.file_name = l.file_name AND c.line_no = l.line_no AND c.place = r.place
    WHERE l.line_no > 1 AND l.line <> ''
    GROUP BY l.file_name, l.line_no, l.line
)
SELECT p.file_name, p.line_no, line, label, amount,
    [
        CASE WHEN list_contains([f.role FOR f IN found], 'v' || i)
            THEN found[list_position([f.role FOR f IN found], 'v' || i)].number ELSE 0 END
        FOR i IN range(1, 29)
    ] AS v,
    CASE WHEN time_column IS NULL THEN TIMESTAMP '2024-01-01'
        WHEN time_column = 'Time' AND seconds >= -63839664000 AND seconds < 251698233600
            THEN TIMESTAMP '2024-01-01'
                + to_microseconds((TRY_CAST(seconds::VARCHAR AS DECIMAL(24, 6)) * 1000000)::BIGINT)
        WHEN time_column = 'ts' AND time_text >= '0001'
            AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(time_text AS TIMESTAMP)
    END AS ts,
    CASE WHEN NOT has_class THEN 'no_class_column'
        WHEN NOT has_amount THEN 'no_amount_column'
        WHEN own.width <> header.width THEN 'field_count'
        WHEN label IS NULL THEN 'bad_class'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reason
FROM picked p
JOIN widths own ON own.file_name = p.file_name AND own.line_no = p.line_no
JOIN widths header ON header.file_name = p.file_name AND header.line_no = 1
