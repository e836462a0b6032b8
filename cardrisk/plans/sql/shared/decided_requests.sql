WITH inputs AS (SELECT * RENAME (request_id AS id) FROM $valid_requests) FROM $decided
