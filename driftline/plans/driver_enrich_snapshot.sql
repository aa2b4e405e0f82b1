-- Unsafe events with the latest driver row.
SELECT u.topic, u."partition", u."offset", u.line, u.vehicle_id, u.driver_id, u.event_type, u.event_time,
       d.first_name, d.last_name, d.available, d.birthdate
FROM {{unsafe_events}} u LEFT JOIN {{driver_current}} d ON u.driver_id = d.id
