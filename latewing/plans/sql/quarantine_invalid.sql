-- Rejected distinct requests with their ordered (field, rule) errors.
WITH {checked_requests}
SELECT request_id, received_at, errors FROM final WHERE NOT valid
