SELECT DISTINCT score, count(*) FILTER (fraud) OVER falling AS tp, count(*) FILTER (NOT fraud) OVER falling AS fp,
    tp / (tp + fp) AS precision, tp / nullif(count(*) FILTER (fraud) OVER (), 0) AS recall,
    fp / nullif(count(*) FILTER (NOT fraud) OVER (), 0) AS false_positive_rate,
    5e0 * fp + 200 * (count(*) FILTER (fraud) OVER () - tp) AS cost
FROM $labelled
WINDOW falling AS (ORDER BY score DESC)
