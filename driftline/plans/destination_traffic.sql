-- Positions inside the polygon of each current shipment, whichever vehicle carries it, per UTC hour.
WITH edges AS (
    SELECT shipment_id, vehicle_id AS own, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2, ring[i + 1].lat AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM {{shipment_rings}} r)
),
inside AS (
    SELECT shipment_id, own, vehicle_id, date_trunc('hour', event_time) AS hour_start
    FROM {{refined_positions}} p JOIN edges ON (y1 > latitude) <> (y2 > latitude) AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1
    WHERE event_time IS NOT NULL AND longitude IS NOT NULL
    GROUP BY topic, "partition", "offset", line, shipment_id, own, vehicle_id, event_time HAVING count(*) % 2 = 1
)
SELECT shipment_id, hour_start, count(*) AS positions, count(DISTINCT vehicle_id) AS vehicles, coalesce(bool_or(vehicle_id = own), false) AS own_vehicle
FROM inside GROUP BY shipment_id, hour_start
