-- Flights neither cancelled nor diverted; a null flag drops the row.
SELECT row_id FROM flight_records WHERE CANCELLED = 0 AND DIVERTED = 0
