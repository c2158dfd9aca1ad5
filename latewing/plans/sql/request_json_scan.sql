-- JSON type and value of the nine fields of object bodies.
WITH {checked_requests}
SELECT request_id, fc.field, fc.json_type, fc.string_value, fc.number_value FROM field_rows
