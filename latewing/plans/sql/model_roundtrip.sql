-- The published model, else the latest unpublished one, with its number of terms.
WITH models AS (
  SELECT model_id, model_path, bool_or(published) AS published, count(*) AS terms FROM model_terms GROUP BY ALL
)
SELECT model_id, model_path, terms FROM models ORDER BY published DESC, model_id DESC LIMIT 1
