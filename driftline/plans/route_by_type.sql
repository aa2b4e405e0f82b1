-- Route of each refined row by event type.
SELECT topic, "partition", "offset", line, route, 'vehicle_tracking_' || route AS destination
FROM (SELECT *, CASE WHEN event_type IS NULL THEN 'unknown' WHEN event_type = 'Normal' THEN 'normal' ELSE 'unsafe' END AS route
      FROM {{refined_positions}} r)
