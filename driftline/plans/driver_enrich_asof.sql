-- Unsafe events with the driver version current at the event time.
SELECT u.topic, u."partition", u."offset", u.line, u.vehicle_id, u.driver_id, u.event_type, u.event_time,
       d.first_name, d.last_name, d.available, d.birthdate
FROM {{unsafe_events}} u
ASOF LEFT JOIN (SELECT DISTINCT * FROM driver_rows) d ON u.driver_id = d.id AND u.event_time >= d.last_update
