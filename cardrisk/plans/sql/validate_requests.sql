SELECT * FROM $checked_requests
