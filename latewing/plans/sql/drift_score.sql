-- Drift score and flag of each valid request.
WITH {checked_requests}, {request_drift}
SELECT request_id, distance_drift_score, drift_detected FROM drift
