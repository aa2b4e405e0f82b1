-- Reading messages under iot/device/+/reading with the device level.
SELECT topic, received_at, regexp_extract(topic, '^iot/device/([^/]+)/reading$', 1) AS device_id, payload
FROM (SELECT DISTINCT * FROM device_messages) WHERE regexp_full_match(topic, 'iot/device/[^/]+/reading')
