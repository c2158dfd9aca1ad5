-- Drift of the last 20 valid requests' distances.
rolled AS (
  SELECT request_id, DISTANCE,
    CAST(least(row_number() OVER w, 20) AS INTEGER) AS window_size,
    CASE WHEN row_number() OVER w >= 20 THEN sum(DISTANCE) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) / 20.0 END AS window_mean
  FROM valid_rows WINDOW w AS (ORDER BY request_id)
),
drift AS (
  SELECT request_id, window_size, window_mean, abs(window_mean - 800.0) / 800.0 AS distance_drift_score,
         coalesce(abs(window_mean - 800.0) / 800.0 >= 0.35, false) AS drift_detected
  FROM rolled
)
