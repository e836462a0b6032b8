WITH arrival AS (WITH inputs AS $arrival_features FROM $input_cells),
final AS (WITH inputs AS $all_features FROM $input_cells)
SELECT feature, count(id) AS n_rows, count(*) FILTER (abs(arrival.x - final.x) > 1e-3) AS n_changed,
    avg(arrival.x) AS mean_arrival, avg(final.x) AS mean_final
FROM $velocity_names
LEFT JOIN (arrival JOIN final USING (id, feature)) USING (feature)
GROUP BY feature
