-- Unsafe events as held by the appended table.
SELECT topic, "partition", "offset", line, vehicle_id, event_type, event_time FROM {{unsafe_events}} u
