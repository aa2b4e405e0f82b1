-- Rejected status messages with their reason.
SELECT topic, received_at, payload AS raw_payload, reason FROM {{device_status_checked}} c WHERE reason IS NOT NULL
