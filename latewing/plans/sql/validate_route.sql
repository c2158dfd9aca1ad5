-- Same-airport check of requests whose fields all pass.
WITH {checked_requests}
SELECT request_id, same_route FROM final WHERE same_route IS NOT NULL
