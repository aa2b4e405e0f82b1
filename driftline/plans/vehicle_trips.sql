-- Trips cut at silences of more than 30 minutes, with their distance over located positions.
WITH p AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time, log_time, topic, "partition", "offset", line) AS rn
           FROM {{refined_with_log_time}} r WHERE event_time IS NOT NULL),
s AS (SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY rn) > INTERVAL 30 MINUTE, true) AS first FROM p),
t AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY vehicle_id ORDER BY rn) AS trip FROM s),
l AS (SELECT vehicle_id, trip, rn, radians(latitude) AS la, radians(longitude) AS lo,
             lag(radians(latitude)) OVER w AS la0, lag(radians(longitude)) OVER w AS lo0
      FROM t WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY rn)),
d AS (SELECT vehicle_id, trip, sum(12742 * asin(sqrt(least(1, pow(sin((la - la0) / 2), 2) + cos(la) * cos(la0) * pow(sin((lo - lo0) / 2), 2))))) FILTER (WHERE la0 IS NOT NULL) AS km
      FROM l GROUP BY ALL)
SELECT t.vehicle_id, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS positions,
       count(*) FILTER (WHERE event_type <> 'Normal') AS unsafe_events, coalesce(any_value(d.km), 0) AS distance_km
FROM t LEFT JOIN d ON d.vehicle_id = t.vehicle_id AND d.trip = t.trip GROUP BY t.vehicle_id, t.trip
