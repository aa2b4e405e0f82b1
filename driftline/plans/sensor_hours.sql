-- Hourly temperature per device without holes; an empty hour repeats the mean before it.
WITH hours AS (
    SELECT device_id, date_trunc('hour', "time") AS hour_start, count(*) AS readings, avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp
    FROM {{sensor_points}} p WHERE device_id IS NOT NULL AND temp IS NOT NULL GROUP BY ALL
),
every AS (
    SELECT device_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hours GROUP BY device_id
)
SELECT device_id, hour_start, coalesce(readings, 0) AS readings, avg_temp, min_temp, max_temp,
       last_value(avg_temp IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY hour_start) AS filled_temp
FROM every LEFT JOIN hours USING (device_id, hour_start)
