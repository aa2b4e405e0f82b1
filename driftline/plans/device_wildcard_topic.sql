-- Messages under iot/device/#.
SELECT topic, received_at, string_split(topic, '/')[3] AS device_id, payload
FROM (SELECT DISTINCT * FROM device_messages) WHERE regexp_full_match(topic, 'iot/device(/.*)?')
