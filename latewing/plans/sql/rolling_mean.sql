-- Mean distance of the last 20 valid requests in request order.
WITH {checked_requests}, {request_drift}
SELECT request_id, window_size, window_mean FROM drift
