-- Mean and population standard deviation (0 becomes 1) of the numeric features.
WITH {labelled_flights},
v AS (
  SELECT 'MONTH' AS feature, CAST(MONTH AS DOUBLE) AS x FROM labelled
  UNION ALL SELECT 'DAY', DAY FROM labelled
  UNION ALL SELECT 'DAY_OF_WEEK', DAY_OF_WEEK FROM labelled
  UNION ALL SELECT 'SCHEDULED_DEPARTURE', SCHEDULED_DEPARTURE FROM labelled
  UNION ALL SELECT 'SCHEDULED_ARRIVAL', SCHEDULED_ARRIVAL FROM labelled
  UNION ALL SELECT 'DISTANCE', DISTANCE FROM labelled
)
SELECT feature, avg(x) AS mean, CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM v GROUP BY feature
