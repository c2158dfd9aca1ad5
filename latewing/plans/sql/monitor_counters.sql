-- Counters of the scoring run.
WITH {checked_requests}, {request_anomalies}, {request_drift}, {request_predictions}, {scored_requests}
SELECT requests_total, predictions_total, validation_errors_total, internal_errors_total, anomalies_total, drift_alerts_total FROM (SELECT
  (SELECT count(*) FROM final) AS requests_total,
  (SELECT count(*) FROM scored) AS predictions_total,
  (SELECT count(*) FROM final WHERE NOT valid) AS validation_errors_total,
  CAST(0 AS BIGINT) AS internal_errors_total,
  (SELECT count(*) FROM scored WHERE anomaly_detected) AS anomalies_total,
  (SELECT count(*) FROM scored WHERE drift_detected) AS drift_alerts_total,
  (SELECT probability FROM scored ORDER BY request_id DESC LIMIT 1) AS last_prediction_probability,
  CAST(NULL AS DOUBLE) AS last_latency_ms,
  CAST(least((SELECT count(*) FROM scored), 20) AS INTEGER) AS distance_window_size,
  (SELECT window_mean FROM scored ORDER BY request_id DESC LIMIT 1) AS distance_window_mean,
  (SELECT distance_drift_score FROM scored ORDER BY request_id DESC LIMIT 1) AS distance_drift_score,
  coalesce((SELECT drift_detected FROM scored ORDER BY request_id DESC LIMIT 1), false) AS drift_detected)
