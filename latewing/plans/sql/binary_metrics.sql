-- Accuracy and class-1 precision, recall and F1 of the served model.
WITH {labelled_flights},
{flight_predictions},
c AS (SELECT count_if(ARRIVAL_DELAYED = 1 AND prediction = 1) AS tp, count_if(ARRIVAL_DELAYED = 0 AND prediction = 1) AS fp,
         count_if(ARRIVAL_DELAYED = 1 AND prediction = 0) AS fn, count_if(ARRIVAL_DELAYED = 0 AND prediction = 0) AS tn FROM scored)
SELECT coalesce((tp + tn) / nullif(CAST(tp + fp + fn + tn AS DOUBLE), 0), 0) AS accuracy,
       coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
       coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
       coalesce(2 * tp / nullif(CAST(2 * tp + fp + fn AS DOUBLE), 0), 0) AS f1 FROM c
