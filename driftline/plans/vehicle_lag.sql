-- Coordinates of the same vehicle's previous record in log order.
SELECT topic, "partition", "offset", line, vehicle_id,
       lag(latitude, 1) OVER w AS lag_latitude, lag(longitude, 1) OVER w AS lag_longitude
FROM {{refined_with_log_time}} r
WINDOW w AS (PARTITION BY vehicle_id ORDER BY log_time, topic, "partition", "offset", line)
