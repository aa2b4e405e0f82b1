-- Good status messages.
SELECT topic, received_at, device_id, status_time, enabled FROM {{device_status_checked}} c WHERE reason IS NULL
