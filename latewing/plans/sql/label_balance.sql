-- Labelled rows per label.
WITH {labelled_flights}
SELECT ARRIVAL_DELAYED, count(*) AS rows FROM labelled GROUP BY ARRIVAL_DELAYED
