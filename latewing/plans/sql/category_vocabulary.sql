-- Distinct codes per code column in code-point order, with their row counts.
WITH {labelled_flights},
pairs AS (
  SELECT 'AIRLINE' AS column_name, AIRLINE AS category FROM labelled
  UNION ALL SELECT 'ORIGIN_AIRPORT', ORIGIN_AIRPORT FROM labelled
  UNION ALL SELECT 'DESTINATION_AIRPORT', DESTINATION_AIRPORT FROM labelled
),
counts AS (SELECT column_name, category, count(*) AS rows FROM pairs GROUP BY ALL)
SELECT column_name, category,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category COLLATE "binary") - 1 AS INTEGER) AS position, rows
FROM counts
