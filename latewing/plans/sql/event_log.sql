-- Monitoring events of the scoring run.
WITH {checked_requests}, {request_anomalies}, {request_drift}, {request_predictions}, {scored_requests}
SELECT request_id, 'point_anomaly_detected' AS event, 'WARNING' AS level, NULL::STRUCT(field VARCHAR, rule VARCHAR)[] AS errors,
       anomaly_reasons AS reasons, NULL::VARCHAR AS feature, NULL::DOUBLE AS window_mean, NULL::DOUBLE AS reference_mean,
       NULL::DOUBLE AS drift_score, NULL::INTEGER AS prediction, NULL::DOUBLE AS probability, NULL::BOOLEAN AS anomaly_detected,
       NULL::BOOLEAN AS drift_detected
FROM scored WHERE anomaly_detected
UNION ALL
SELECT request_id, 'drift_detected', 'WARNING', NULL, NULL, 'distance', window_mean, 800.0, distance_drift_score,
       NULL, NULL, NULL, NULL
FROM scored WHERE drift_detected
UNION ALL
SELECT request_id, 'prediction_success', 'INFO', NULL, NULL, NULL, NULL, NULL, NULL, delay_risk, probability,
       anomaly_detected, drift_detected
FROM scored
UNION ALL
SELECT request_id, 'validation_error', 'WARNING', errors, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM final WHERE NOT valid
