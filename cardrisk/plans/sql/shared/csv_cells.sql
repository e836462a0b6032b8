-- Every cell of every line, with its place and without its quotes.
WITH split AS (
    SELECT file_name, line_no, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells FROM csv_lines
)
SELECT file_name, line_no, place,
    CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS text,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(trim(text) AS DOUBLE)) THEN TRY_CAST(trim(text) AS DOUBLE) END AS number
FROM (SELECT file_name, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM split)
