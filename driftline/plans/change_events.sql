-- Typed change events of the captured tables.
SELECT topic, "partition", "offset", table_name, op, lsn, tx_id, source_ts_ms, ts_ms, snapshot, id
FROM {{change_events_parsed}} e
