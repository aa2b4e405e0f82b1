-- Unsafe events keyed by driver id.
SELECT topic, "partition", "offset", line, CAST(driver_id AS VARCHAR) AS new_key, driver_id, vehicle_id, event_type
FROM {{unsafe_events}} u
