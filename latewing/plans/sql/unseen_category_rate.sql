-- Share of valid requests whose code has no category term in the served model.
WITH {checked_requests}, {request_predictions}
SELECT column_name, count(*) AS requests, count_if(NOT seen) AS unseen,
       coalesce(count_if(NOT seen) / nullif(CAST(count(*) AS DOUBLE), 0), 0) AS share
FROM (
  SELECT 'AIRLINE' AS column_name, AIRLINE IN (SELECT category FROM cat WHERE column_name = 'AIRLINE' AND category IS NOT NULL) AS seen FROM valid_rows
  UNION ALL SELECT 'ORIGIN_AIRPORT', ORIGIN_AIRPORT IN (SELECT category FROM cat WHERE column_name = 'ORIGIN_AIRPORT' AND category IS NOT NULL) FROM valid_rows
  UNION ALL SELECT 'DESTINATION_AIRPORT', DESTINATION_AIRPORT IN (SELECT category FROM cat WHERE column_name = 'DESTINATION_AIRPORT' AND category IS NOT NULL) FROM valid_rows
) GROUP BY column_name
