-- Driver-to-vehicle edges with names and the number of records per pair.
SELECT p.driver_id, p.vehicle_id, d.first_name, d.last_name, p.records
FROM (SELECT driver_id, vehicle_id, count(*) AS records FROM {{refined_positions}} r
      WHERE driver_id IS NOT NULL GROUP BY ALL) p
JOIN {{driver_current}} d ON d.id = p.driver_id
