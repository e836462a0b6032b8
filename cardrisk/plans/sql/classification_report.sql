WITH classes AS (
    SELECT class::INTEGER::VARCHAR AS entry,
        count(*) FILTER (fraud = class AND (score >= 0.5) = class) AS hits,
        count(*) FILTER (fraud = class) AS support,
        coalesce(hits / nullif(count(*) FILTER ((score >= 0.5) = class), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES (false), (true)) kinds(class) LEFT JOIN $labelled ON true GROUP BY class
),
overall AS (SELECT sum(support)::BIGINT AS total, sum(hits) / greatest(total, 1) AS accuracy FROM classes)
SELECT entry, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT 'accuracy', accuracy, accuracy, accuracy, total FROM overall
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), total FROM classes, overall GROUP BY total
UNION ALL SELECT 'weighted avg', sum(COLUMNS('^[prf]\z') * support) / greatest(total, 1), total
FROM classes, overall GROUP BY total
