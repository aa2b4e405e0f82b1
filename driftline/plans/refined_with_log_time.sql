-- Refined positions with the record time of their log record, for log-order jobs.
SELECT r.*, t."timestamp" AS log_time
FROM {{refined_positions}} r
JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tracking_records) t USING (topic, "partition", "offset")
