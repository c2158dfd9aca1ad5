-- Anomaly flag and ordered reasons of valid requests.
WITH {checked_requests}, {request_anomalies}
SELECT request_id, len(anomaly_reasons) > 0 AS anomaly_detected, anomaly_reasons FROM anomalies
