-- Drivers changed since 2025-10-26 merged into the table compacted before it.
WITH d AS (SELECT DISTINCT * FROM driver_rows),
t AS (SELECT DISTINCT ON (id) * FROM d WHERE last_update < TIMESTAMPTZ '2025-10-26 00:00:00+00' ORDER BY id, last_update DESC),
s AS (SELECT DISTINCT ON (id) * FROM d WHERE last_update >= TIMESTAMPTZ '2025-10-26 00:00:00+00' ORDER BY id, last_update DESC)
SELECT id, first_name, last_name, available, birthdate, last_update FROM s
UNION ALL
SELECT id, first_name, last_name, available, birthdate, last_update FROM t WHERE id NOT IN (SELECT id FROM s)
