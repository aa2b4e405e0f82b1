-- Readings as time-series points.
SELECT 'sensor_reading' AS measurement, TRY_CAST(ts AS TIMESTAMPTZ) AS "time", uuid AS device_id, MAP {'uuid': uuid} AS tags,
       CASE WHEN json_type(j, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(j, '$.temp') AS DOUBLE) END AS temp,
       CASE WHEN json_type(j, '$.level') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(j, '$.level') AS DOUBLE) END AS level,
       received_at
FROM (
    SELECT *, json_extract_string(j, '$.ts') AS ts, json_extract_string(j, '$.uuid') AS uuid
    FROM (SELECT *, payload::JSON AS j FROM (SELECT DISTINCT * FROM device_messages)
          WHERE regexp_full_match(topic, 'iot/device/[^/]+/reading') AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT')
)
WHERE json_type(j, '$.ts') = 'VARCHAR'
  AND regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
  AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL
