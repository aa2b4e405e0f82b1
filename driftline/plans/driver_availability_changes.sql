-- Driver versions whose availability flag (case-insensitive) differs from the previous version.
SELECT id, last_update, previous_available, available
FROM (SELECT id, last_update, available, lag(available) OVER (PARTITION BY id ORDER BY last_update) AS previous_available
      FROM (SELECT DISTINCT * FROM driver_rows))
WHERE upper(previous_available) <> upper(available)
