-- Current row per shipment by log offset; all-null changes delete.
SELECT shipment_id, vehicle_id, target_wkt, create_ts, update_ts
FROM (SELECT DISTINCT ON (shipment_id) * FROM shipment_changes ORDER BY shipment_id, "offset" DESC)
WHERE NOT (vehicle_id IS NULL AND target_wkt IS NULL AND create_ts IS NULL AND update_ts IS NULL)
