-- Rejected requests per (field, rule).
WITH {checked_requests}
SELECT e.field, e.rule, count(*) AS requests FROM (SELECT unnest(errors) AS e FROM final WHERE NOT valid) GROUP BY ALL
