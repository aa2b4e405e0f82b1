-- One hash per vehicle: its last refined row in log order as text fields, nulls left out.
SELECT 'vehicle_tracking_refined:' || vehicle_id AS store_key,
       map_from_entries(list_filter([
           {'k': 'SOURCE', 'v': source}, {'k': 'TIMESTAMP', 'v': CAST(epoch_ms(event_time) AS VARCHAR)},
           {'k': 'VEHICLEID', 'v': CAST(vehicle_id AS VARCHAR)}, {'k': 'DRIVERID', 'v': CAST(driver_id AS VARCHAR)},
           {'k': 'ROUTEID', 'v': CAST(route_id AS VARCHAR)}, {'k': 'EVENTTYPE', 'v': event_type},
           {'k': 'LATITUDE', 'v': CAST(latitude AS VARCHAR)}, {'k': 'LONGITUDE', 'v': CAST(longitude AS VARCHAR)},
           {'k': 'CORRELATIONID', 'v': correlation_id}], lambda e: e.v IS NOT NULL)) AS fields
FROM (SELECT DISTINCT ON (vehicle_id) * FROM {{refined_with_log_time}} r
      ORDER BY vehicle_id, log_time DESC, topic DESC, "partition" DESC, "offset" DESC, line DESC)
