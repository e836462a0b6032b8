SELECT id AS request_id, served.score AS score_served, rebuilt.score AS score_rebuilt,
    served.is_fraud AS is_fraud_served, rebuilt.is_fraud AS is_fraud_rebuilt
FROM $decided_requests served
JOIN (WITH inputs AS $rebuilt_requests FROM $decided) rebuilt USING (id, model_version)
WHERE model_version = 'v1'
