-- Records with record time in [2025-10-25 00:00, 01:00) UTC.
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
FROM tracking_records
WHERE "timestamp" >= TIMESTAMPTZ '2025-10-25 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-10-25 01:00:00+00'
