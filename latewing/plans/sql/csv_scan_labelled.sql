-- The labelled rows without their key (a CSV round trip keeps the multiset).
WITH {labelled_flights}
SELECT MONTH, DAY, DAY_OF_WEEK, AIRLINE, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE, SCHEDULED_ARRIVAL, DISTANCE, ARRIVAL_DELAYED FROM labelled
