SELECT request_id, ts, '/score' AS endpoint FROM $valid_requests
UNION SELECT request_id, ts, endpoint FROM api_requests WHERE endpoint = '/metrics'
