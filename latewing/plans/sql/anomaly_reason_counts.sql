-- Valid requests per anomaly rule.
WITH {checked_requests}, {request_anomalies}
SELECT reason, count(*) AS requests FROM (SELECT unnest(anomaly_reasons) AS reason FROM anomalies) GROUP BY reason
