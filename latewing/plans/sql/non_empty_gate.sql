-- Lines, data rows and pass flag per export file.
SELECT file_id, count(*) AS line_count, greatest(count(*) - 1, 0) AS data_rows, count(*) > 0 AS passed
FROM flight_csv_lines GROUP BY file_id
