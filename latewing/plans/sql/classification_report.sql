-- Per-label precision, recall, F1 and support, then accuracy, macro and weighted averages.
WITH {labelled_flights},
{flight_predictions},
c AS (SELECT count_if(ARRIVAL_DELAYED = 1 AND prediction = 1) AS tp, count_if(ARRIVAL_DELAYED = 0 AND prediction = 1) AS fp,
         count_if(ARRIVAL_DELAYED = 1 AND prediction = 0) AS fn, count_if(ARRIVAL_DELAYED = 0 AND prediction = 0) AS tn FROM scored),
lab AS (
  SELECT '0' AS label, coalesce(tn / nullif(CAST(tn + fn AS DOUBLE), 0), 0) AS precision,
         coalesce(tn / nullif(CAST(tn + fp AS DOUBLE), 0), 0) AS recall,
         coalesce(2 * tn / nullif(CAST(2 * tn + fn + fp AS DOUBLE), 0), 0) AS f1, tn + fp AS support
  FROM c WHERE tn + fp + fn > 0
  UNION ALL
  SELECT '1', coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0), coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0),
         coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0), tp + fn
  FROM c WHERE tp + fn + fp > 0
),
n AS (SELECT tp + fp + fn + tn AS n, coalesce((tp + tn) / nullif(CAST(tp + fp + fn + tn AS DOUBLE), 0), 0) AS acc FROM c)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM lab
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n) FROM lab
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT n FROM n) FROM lab
