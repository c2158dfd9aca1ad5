-- Length check of code fields holding strings.
WITH {checked_requests}
SELECT request_id, fc.field, CAST(fc.length AS INTEGER) AS length, fc.rule IS DISTINCT FROM 'length' AS ok FROM field_rows WHERE fc.field IN ('airline', 'origin_airport', 'destination_airport') AND fc.json_type = 'string'
