-- Served-model probability and prediction of every labelled flight.
WITH {labelled_flights}, {flight_predictions}
SELECT row_id, ARRIVAL_DELAYED, probability, prediction FROM scored
