-- Scored valid requests.
WITH {checked_requests}, {request_anomalies}, {request_drift}, {request_predictions}, {scored_requests}
SELECT request_id, arrival_delayed, delay_risk, probability, model_path, anomaly_detected, anomaly_reasons, drift_detected, distance_drift_score FROM scored
