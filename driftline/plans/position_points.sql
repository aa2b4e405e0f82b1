-- Refined positions as time-series points.
SELECT topic, "partition", "offset", line, 'vehicle_position' AS measurement, event_time AS "time",
       map_from_entries(list_filter([{'k': 'vehicle_id', 'v': CAST(vehicle_id AS VARCHAR)}, {'k': 'driver_id', 'v': CAST(driver_id AS VARCHAR)},
                                     {'k': 'route_id', 'v': CAST(route_id AS VARCHAR)}], lambda e: e.v IS NOT NULL)) AS tags,
       latitude, longitude
FROM {{refined_positions}} r WHERE event_time IS NOT NULL
