-- Inside/outside status of each located position against its vehicle's first valid polygon (even-odd rule).
WITH fence AS (SELECT DISTINCT ON (vehicle_id) * FROM {{shipment_rings}} v WHERE vehicle_id IS NOT NULL ORDER BY vehicle_id, shipment_id),
pos AS (
    SELECT r.*, f.shipment_id, f.ring FROM {{refined_positions}} r JOIN fence f USING (vehicle_id)
    WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL
),
crossings AS (
    SELECT topic, "partition", "offset", line,
           sum(CASE WHEN ((ring[i].lat > latitude) <> (ring[i + 1].lat > latitude))
                     AND longitude < (ring[i + 1].lon - ring[i].lon) * (latitude - ring[i].lat) / (ring[i + 1].lat - ring[i].lat) + ring[i].lon
                    THEN 1 ELSE 0 END) AS n
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM pos)
    GROUP BY ALL
)
SELECT p.topic, p."partition", p."offset", p.line, p.vehicle_id, p.event_time, p.latitude, p.longitude, p.shipment_id,
       CASE WHEN c.n % 2 = 1 THEN 'INSIDE' ELSE 'OUTSIDE' END AS status
FROM pos p JOIN crossings c USING (topic, "partition", "offset", line)
