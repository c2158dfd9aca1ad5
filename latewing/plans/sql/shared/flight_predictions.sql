-- The served model's prediction for each labelled flight.
served AS (
  SELECT model_id FROM (
    SELECT model_id, bool_or(published) AS published FROM model_terms GROUP BY model_id
  ) ORDER BY published DESC, model_id DESC LIMIT 1
),
terms AS (SELECT t.* FROM model_terms t JOIN served USING (model_id)),
num AS (
  SELECT column_name, center, scale, weight FROM terms
  WHERE term = 'numeric' AND column_name IN ('MONTH','DAY','DAY_OF_WEEK','SCHEDULED_DEPARTURE','SCHEDULED_ARRIVAL','DISTANCE')
),
cat AS (SELECT column_name, category, sum(weight) AS weight FROM terms WHERE term = 'category' GROUP BY ALL),
icpt AS (SELECT coalesce(sum(weight), 0) AS w FROM terms WHERE term = 'intercept'),
margins AS (SELECT r.row_id, r.ARRIVAL_DELAYED, r.AIRLINE, (SELECT w FROM icpt)
    + coalesce((SELECT sum(weight * (CAST(r.MONTH AS DOUBLE) - center) / scale) FROM num WHERE column_name = 'MONTH'), 0)
    + coalesce((SELECT sum(weight * (CAST(r.DAY AS DOUBLE) - center) / scale) FROM num WHERE column_name = 'DAY'), 0)
    + coalesce((SELECT sum(weight * (CAST(r.DAY_OF_WEEK AS DOUBLE) - center) / scale) FROM num WHERE column_name = 'DAY_OF_WEEK'), 0)
    + coalesce((SELECT sum(weight * (CAST(r.SCHEDULED_DEPARTURE AS DOUBLE) - center) / scale) FROM num WHERE column_name = 'SCHEDULED_DEPARTURE'), 0)
    + coalesce((SELECT sum(weight * (CAST(r.SCHEDULED_ARRIVAL AS DOUBLE) - center) / scale) FROM num WHERE column_name = 'SCHEDULED_ARRIVAL'), 0)
    + coalesce((SELECT sum(weight * (CAST(r.DISTANCE AS DOUBLE) - center) / scale) FROM num WHERE column_name = 'DISTANCE'), 0)
    + coalesce((SELECT weight FROM cat WHERE column_name = 'AIRLINE' AND category = r.AIRLINE), 0)
    + coalesce((SELECT weight FROM cat WHERE column_name = 'ORIGIN_AIRPORT' AND category = r.ORIGIN_AIRPORT), 0)
    + coalesce((SELECT weight FROM cat WHERE column_name = 'DESTINATION_AIRPORT' AND category = r.DESTINATION_AIRPORT), 0) AS margin FROM labelled r),
scored AS (SELECT row_id, ARRIVAL_DELAYED, AIRLINE, 1.0 / (1.0 + exp(-margin)) AS probability, CAST(margin > 0 AS INTEGER) AS prediction FROM margins)
