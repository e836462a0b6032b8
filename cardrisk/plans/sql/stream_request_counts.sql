SELECT endpoint, count(*) AS requests_total, max(ts) AS last_ts FROM $counted_requests GROUP BY endpoint
