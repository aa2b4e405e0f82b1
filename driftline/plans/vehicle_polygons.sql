-- Current shipment polygons per vehicle, by shipment id.
SELECT vehicle_id, list({'shipment_id': shipment_id, 'target_wkt': target_wkt} ORDER BY shipment_id) AS targets
FROM {{shipments_current}} s WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
