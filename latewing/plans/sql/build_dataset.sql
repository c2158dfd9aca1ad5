-- The labelled rows.
SELECT row_id, MONTH, DAY, DAY_OF_WEEK, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, DISTANCE, CAST(ARRIVAL_DELAY > 15 AS INTEGER) AS ARRIVAL_DELAYED
FROM flight_records
WHERE CANCELLED = 0 AND DIVERTED = 0
  AND MONTH IS NOT NULL AND DAY IS NOT NULL AND DAY_OF_WEEK IS NOT NULL AND AIRLINE IS NOT NULL
  AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL AND SCHEDULED_DEPARTURE IS NOT NULL
  AND SCHEDULED_ARRIVAL IS NOT NULL AND DISTANCE IS NOT NULL
  AND ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)
