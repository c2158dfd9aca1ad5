-- Whether each export file's header names each of the 12 required columns.
WITH h AS (
  SELECT file_id, list_transform(string_split(line, ','), lambda x: replace(x, '"', '')) AS names
  FROM flight_csv_lines WHERE line_no = 1
),
req AS (
  SELECT unnest(['MONTH','DAY','DAY_OF_WEEK','AIRLINE','ORIGIN_AIRPORT','DESTINATION_AIRPORT','SCHEDULED_DEPARTURE',
                 'SCHEDULED_ARRIVAL','DISTANCE','ARRIVAL_DELAY','CANCELLED','DIVERTED']) AS column_name
)
SELECT file_id, column_name, list_contains(names, column_name) AS present FROM h, req
