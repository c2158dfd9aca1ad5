-- Drift per normalised origin airport.
WITH {checked_requests},
keyed AS (
  SELECT request_id, ORIGIN_AIRPORT AS origin_airport,
    CASE WHEN row_number() OVER w >= 20 THEN sum(DISTANCE) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) / 20.0 END AS window_mean
  FROM valid_rows WINDOW w AS (PARTITION BY ORIGIN_AIRPORT ORDER BY request_id)
)
SELECT request_id, origin_airport, window_mean, abs(window_mean - 800.0) / 800.0 AS distance_drift_score, coalesce(abs(window_mean - 800.0) / 800.0 >= 0.35, false) AS drift_detected FROM keyed
