-- Late label (strictly more than 15 minutes) of every flight with a known delay.
SELECT row_id, CAST(ARRIVAL_DELAY > 15 AS INTEGER) AS ARRIVAL_DELAYED
FROM flight_records WHERE ARRIVAL_DELAY IS NOT NULL AND NOT isnan(ARRIVAL_DELAY)
