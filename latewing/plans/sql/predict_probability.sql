-- Served-model probability of each valid request.
WITH {checked_requests}, {request_predictions}
SELECT request_id, probability FROM predicted
