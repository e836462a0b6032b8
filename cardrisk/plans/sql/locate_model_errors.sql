WITH judged AS (
    SELECT side, feature, if(isfinite(x), round(x, 6), NULL) AS x, label = 1 AS fraud, is_fraud
    FROM (
        (
            WITH inputs AS (FROM features_baseline)
            SELECT 'baseline' AS side, feature, x, label, is_fraud, model_version
            FROM $decided JOIN $input_cells USING (id)
        )
        UNION ALL (
            WITH inputs AS $all_features
            SELECT 'current', feature, x, known.label, is_fraud, model_version
            FROM $decided JOIN $input_cells USING (id) JOIN transactions_raw known USING (id)
        )
    )
    WHERE model_version = 'v1' AND label IS NOT NULL
),
deciles AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(x ORDER BY x) AS sorted FROM judged WHERE side = 'baseline' AND x IS NOT NULL GROUP BY ALL
    )
),
outcomes AS (
    SELECT {side: side, feature: feature, band: band, edge: if(band < 0, NULL, edges[band + 1])} AS grp, fraud, is_fraud
    FROM (
        SELECT *, if(x IS NULL, -1, coalesce(len([e FOR e IN edges IF e < x]), 0))::INTEGER AS band
        FROM judged LEFT JOIN deciles USING (feature)
    )
)
SELECT grp.side, grp.feature, grp.band, grp.edge AS upper_edge, tn, fp, fn, tp, cost FROM $confusion
