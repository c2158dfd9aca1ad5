-- Valid distinct requests as model rows.
WITH {checked_requests}
SELECT * FROM valid_rows
