-- Fields that are missing or of an unacceptable type.
WITH {checked_requests}
SELECT request_id, fc.field, fc.rule FROM field_rows WHERE fc.rule IN ('missing', 'type')
