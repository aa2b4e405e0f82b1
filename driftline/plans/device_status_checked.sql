-- Status messages with the first failing strict check.
SELECT topic, received_at, payload, json_extract_string(j, '$.id') AS device_id,
       CASE WHEN ts_ok THEN TRY_CAST(replace(ts, ' ', 'T') || 'Z' AS TIMESTAMPTZ) END AS status_time,
       TRY_CAST(json_extract_string(j, '$.enabled') AS BOOLEAN) AS enabled,
       CASE WHEN j IS NULL THEN 'malformed'
            WHEN coalesce(json_type(j, '$.id'), '') <> 'VARCHAR' THEN 'id'
            WHEN NOT ts_ok OR TRY_CAST(replace(ts, ' ', 'T') || 'Z' AS TIMESTAMPTZ) IS NULL THEN 'timestamp'
            WHEN coalesce(json_type(j, '$.enabled'), '') <> 'BOOLEAN' THEN 'enabled' END AS reason
FROM (
    SELECT *, coalesce(json_type(j, '$.timestamp') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false) AS ts_ok,
           json_extract_string(j, '$.timestamp') AS ts
    FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
          FROM (SELECT DISTINCT * FROM device_messages) WHERE regexp_full_match(topic, 'iot/device/[^/]+/status'))
)
