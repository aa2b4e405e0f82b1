-- First offset at or after 2025-10-26 00:00 UTC per topic partition.
SELECT topic, "partition", min("offset") AS "offset"
FROM tracking_records WHERE "timestamp" >= TIMESTAMPTZ '2025-10-26 00:00:00+00'
GROUP BY ALL
