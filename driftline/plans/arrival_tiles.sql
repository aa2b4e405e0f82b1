-- Arrival tiles for each ENTERING transition.
SELECT topic, "partition", "offset", line, vehicle_id AS rowkey, 'text' AS tile, 'tweet' AS tile_key,
       to_json({'text': 'Vehicle ' || vehicle_id || ' is near its destination'})::VARCHAR AS data
FROM {{fence_transitions}} t WHERE status = 'ENTERING'
