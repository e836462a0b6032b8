-- The top-level fields of each scoring request whose body is one JSON object; of a repeated name, the last.
WITH bodies AS (
    SELECT DISTINCT request_id,
        CASE WHEN NOT json_valid(payload) THEN '{}'
            WHEN json_type(payload) = 'OBJECT' THEN payload ELSE '{}' END AS body
    FROM api_requests WHERE endpoint = '/score'
)
SELECT request_id, e.key AS name, e.type AS kind, e.value ->> '$' AS text,
    CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(trim(text) AS DOUBLE)) THEN TRY_CAST(trim(text) AS DOUBLE) END AS number
FROM bodies, json_each(body) e
QUALIFY row_number() OVER (PARTITION BY request_id, e.key ORDER BY e.id DESC) = 1
