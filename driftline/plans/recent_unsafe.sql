-- Unsafe events in the 300,001 ms before 2025-10-27 12:00 UTC.
SELECT topic, "partition", "offset", line, vehicle_id, event_type, event_time
FROM {{unsafe_events}} u
WHERE event_time > TIMESTAMPTZ '2025-10-27 12:00:00+00' - INTERVAL 300001 MILLISECOND
  AND event_time <= TIMESTAMPTZ '2025-10-27 12:00:00+00'
