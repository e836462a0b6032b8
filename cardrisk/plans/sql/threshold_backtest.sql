WITH final AS $labelled,
known AS (
    SELECT day, d.score, r.label = 1 AS fraud
    FROM (SELECT DISTINCT day FROM final)
    JOIN transactions_scored d ON d.ts < day
    JOIN decision_labels r ON r.decision_id = d.id AND r.reported_at < day AND r.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, d.id ORDER BY r.reported_at DESC, r.label_id DESC) = 1
),
outcomes AS (
    SELECT {'day': day, 'candidate': candidate} AS grp, fraud, score >= candidate AS is_fraud FROM known, $grid
),
tuned AS (
    SELECT grp.day, tn + fp + fn + tp AS size, grp.candidate FROM $confusion
    QUALIFY row_number() OVER (PARTITION BY grp.day ORDER BY cost, grp.candidate) = 1
)
SELECT day, coalesce(size, 0) AS n_tuning, coalesce(candidate, 0.5) AS threshold, count(*) AS n_rows,
    sum(if((score >= coalesce(candidate, 0.5)) = fraud, 0e0, if(fraud, 200, 5))) AS cost_tuned,
    sum(if(is_fraud = fraud, 0e0, if(fraud, 200, 5))) AS cost_logged
FROM final LEFT JOIN tuned USING (day) GROUP BY day, size, candidate
