SELECT * EXCLUDE (error) FROM $checked_requests WHERE error IS NULL
