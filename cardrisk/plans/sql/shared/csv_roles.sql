-- For each file, the header cell that plays each role. Capitalised spellings sort first, and win.
SELECT file_name, CASE text WHEN 'ts' THEN 'time' ELSE lower(text) END AS role,
    min(text) AS spelling, first(place ORDER BY text, place) AS place
FROM $csv_cells
WHERE line_no = 1 AND regexp_full_match(text, '[Cc]lass|[Aa]mount|Time|ts|[Vv]([1-9]|1\d|2[0-8])')
GROUP BY ALL
