-- Latest good status per device.
SELECT DISTINCT ON (device_id) device_id, status_time, enabled, received_at
FROM {{device_status_good}} g ORDER BY device_id, status_time DESC, received_at DESC, enabled DESC
