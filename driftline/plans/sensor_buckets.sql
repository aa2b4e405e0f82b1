-- One reading per sensor, month bucket, time and type; latest arrival wins.
SELECT sensor_id, bucket_id, reading_time_id, reading_type, CAST(round(value, 4) AS DECIMAL(18, 4)) AS reading_value
FROM (
    SELECT DISTINCT ON (sensor_id, bucket_id, reading_time_id, reading_type) *
    FROM (
        SELECT device_id AS sensor_id, strftime("time", '%Y-%m') AS bucket_id, "time" AS reading_time_id, received_at, 'temp' AS reading_type, temp AS value
        FROM {{sensor_points}} a WHERE temp IS NOT NULL
        UNION ALL
        SELECT device_id, strftime("time", '%Y-%m'), "time", received_at, 'level', level FROM {{sensor_points}} b WHERE level IS NOT NULL
    )
    ORDER BY sensor_id, bucket_id, reading_time_id, reading_type, received_at DESC, value DESC
)
