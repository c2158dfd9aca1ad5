-- The anomaly rules that each valid request breaks.
anomalies AS (
  SELECT request_id,
    list_filter([CASE WHEN DISTANCE > 5000 THEN 'distance>5000' END,
                 CASE WHEN SCHEDULED_DEPARTURE < 300 THEN 'scheduled_departure<300' END,
                 CASE WHEN SCHEDULED_DEPARTURE > 2300 THEN 'scheduled_departure>2300' END], lambda x: x IS NOT NULL) AS anomaly_reasons
  FROM valid_rows
)
