-- Last geofence transition of each vehicle in log order.
SELECT DISTINCT ON (vehicle_id) vehicle_id, t.status, t.event_time, t.shipment_id
FROM {{fence_transitions}} t
JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tracking_records) r USING (topic, "partition", "offset")
ORDER BY vehicle_id, r."timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC, line DESC
