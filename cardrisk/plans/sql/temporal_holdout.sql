SELECT id, ts, label, row_number() OVER (ORDER BY ts, id) AS time_position,
    if(time_position <= floor(0.8 * count(*) OVER ()), 'train', 'holdout') AS split
FROM features_baseline
