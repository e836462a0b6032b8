SELECT id, model_version, score, coalesce(stored.threshold, 0.5) AS policy_threshold,
    stored.threshold IS NULL AS used_default,
    CASE WHEN score >= policy_threshold AND NOT is_fraud THEN 'newly_flagged'
        WHEN score < policy_threshold AND is_fraud THEN 'newly_passed' ELSE 'same' END AS change
FROM transactions_scored LEFT JOIN $thresholds stored USING (model_version)
