-- Confusion counts of the served model on the labelled flights.
WITH {labelled_flights}, {flight_predictions}
SELECT count_if(ARRIVAL_DELAYED = 1 AND prediction = 1) AS tp, count_if(ARRIVAL_DELAYED = 0 AND prediction = 1) AS fp,
         count_if(ARRIVAL_DELAYED = 1 AND prediction = 0) AS fn, count_if(ARRIVAL_DELAYED = 0 AND prediction = 0) AS tn FROM scored
