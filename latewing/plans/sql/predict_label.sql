-- Served-model prediction of each valid request.
WITH {checked_requests}, {request_predictions}
SELECT request_id, prediction FROM predicted
