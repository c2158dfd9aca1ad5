-- Calendar check of requests with good fields and distinct airports.
WITH {checked_requests}
SELECT request_id, day_exists FROM final WHERE day_exists IS NOT NULL
