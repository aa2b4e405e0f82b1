-- Outbox rows routed to per-type destinations, one per id.
SELECT id, 'priv.' || event_type || '.event.v1' AS destination, aggregate_id AS key, payload_json AS value, created_at
FROM (SELECT DISTINCT ON (id) * FROM outbox_rows) WHERE event_type IS NOT NULL
