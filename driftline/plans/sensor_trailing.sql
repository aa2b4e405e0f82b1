-- Temperature totals per device over the 24 hours up to 2025-10-28 UTC.
SELECT device_id, sum(temp) AS total_temp, count(*) AS n FROM {{sensor_points}} p
WHERE "time" > TIMESTAMPTZ '2025-10-27 00:00:00+00' AND "time" <= TIMESTAMPTZ '2025-10-28 00:00:00+00' AND temp IS NOT NULL
GROUP BY device_id
