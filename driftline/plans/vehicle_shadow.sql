-- Latest non-null value of each column per vehicle in log order.
SELECT vehicle_id,
       arg_max(driver_id, (log_time, topic, "partition", "offset", line)) FILTER (WHERE driver_id IS NOT NULL) AS driver_id,
       arg_max(source, (log_time, topic, "partition", "offset", line)) FILTER (WHERE source IS NOT NULL) AS source,
       arg_max(event_type, (log_time, topic, "partition", "offset", line)) FILTER (WHERE event_type IS NOT NULL) AS event_type,
       arg_max(latitude, (log_time, topic, "partition", "offset", line)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
       arg_max(longitude, (log_time, topic, "partition", "offset", line)) FILTER (WHERE longitude IS NOT NULL) AS longitude
FROM {{refined_with_log_time}} r
GROUP BY vehicle_id
