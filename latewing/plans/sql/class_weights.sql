-- Per configuration and label: rows and balanced (n / (k * rows)) or unit weight.
WITH {labelled_flights},
counts AS (SELECT ARRIVAL_DELAYED, count(*) AS rows FROM labelled GROUP BY ALL),
tot AS (SELECT sum(rows) AS n, count(*) AS k FROM counts),
cfg AS (
  SELECT config_id, CASE WHEN class_weight IS NULL OR class_weight IN ('none', 'None', '') THEN NULL ELSE class_weight END AS cw
  FROM experiment_configs
)
SELECT CAST(config_id AS BIGINT) AS config_id, ARRIVAL_DELAYED, rows,
       CASE WHEN cw = 'balanced' THEN CAST(n AS DOUBLE) / (k * rows) ELSE 1.0 END AS weight
FROM cfg, counts, tot
