-- ENTERING/LEAVING where a vehicle's status changes in log order.
SELECT topic, "partition", "offset", line, vehicle_id, event_time, shipment_id,
       CASE WHEN status = 'INSIDE' THEN 'ENTERING' ELSE 'LEAVING' END AS status
FROM (
    SELECT s.*, lag(s.status) OVER (PARTITION BY s.vehicle_id ORDER BY t."timestamp", s.topic, s."partition", s."offset", s.line) AS prev
    FROM {{fence_status}} s
    JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tracking_records) t USING (topic, "partition", "offset")
)
WHERE prev IS NOT NULL AND prev <> status
