-- Each version's stored threshold, where its policy has one.
SELECT model_version, text::DOUBLE AS threshold
FROM (SELECT *, CASE WHEN json_valid(policy_json) THEN policy_json ->> 'best_threshold' END AS text FROM model_bundles)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
