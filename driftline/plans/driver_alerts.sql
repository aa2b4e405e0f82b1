-- Alert tiles: driver name and event type.
SELECT topic, "partition", "offset", line, driver_id AS rowkey, 'text' AS tile, 'tweet' AS tile_key,
       to_json({'text': concat_ws(' ', first_name, last_name, event_type)})::VARCHAR AS data
FROM {{driver_enrich_asof}} e
