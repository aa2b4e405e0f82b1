-- Devices with readings that arrived more than five minutes after their own time.
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE lag_us > 300000000) AS late_readings,
       max(CAST(floor(lag_us / 1000.0) AS BIGINT)) AS max_lag_ms
FROM (SELECT device_id, epoch_us(received_at) - epoch_us("time") AS lag_us FROM {{sensor_points}} p WHERE device_id IS NOT NULL)
GROUP BY device_id HAVING late_readings > 0
