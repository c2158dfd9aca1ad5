-- HHMM check of scheduled times that pass type and range.
WITH {checked_requests}
SELECT request_id, fc.field, fc.rule IS NULL AS ok FROM field_rows WHERE fc.field IN ('scheduled_departure', 'scheduled_arrival') AND (fc.rule IS NULL OR fc.rule = 'hhmm')
