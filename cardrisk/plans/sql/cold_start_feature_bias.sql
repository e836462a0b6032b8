WITH cold AS (WITH inputs AS $cold_features FROM $input_cells),
warm AS (WITH inputs AS $all_features FROM $input_cells)
SELECT feature, count(id) AS n_rows, count(*) FILTER (abs(cold.x - warm.x) > 1e-3) AS n_changed,
    avg(cold.x) AS mean_cold, avg(warm.x) AS mean_warm
FROM $velocity_names
LEFT JOIN (cold JOIN warm USING (id, feature)) USING (feature)
GROUP BY feature
