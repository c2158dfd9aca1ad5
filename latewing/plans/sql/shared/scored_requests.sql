-- Predictions, anomalies and drift of each valid request together.
scored AS (
  SELECT p.request_id, p.prediction = 1 AS arrival_delayed, p.prediction AS delay_risk, p.probability,
         (SELECT model_path FROM served) AS model_path, len(a.anomaly_reasons) > 0 AS anomaly_detected,
         a.anomaly_reasons, d.drift_detected, d.distance_drift_score, d.window_mean
  FROM predicted p JOIN anomalies a USING (request_id) JOIN drift d USING (request_id)
)
