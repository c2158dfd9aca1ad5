-- Normalised codes of code fields with an acceptable length.
WITH {checked_requests}
SELECT request_id, fc.field, CASE WHEN fc.rule IS NULL THEN fc.norm END AS normalized, fc.rule IS NULL AS ok FROM field_rows WHERE fc.field IN ('airline', 'origin_airport', 'destination_airport') AND fc.json_type = 'string' AND fc.rule IS DISTINCT FROM 'length'
