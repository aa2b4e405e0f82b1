-- Latest whole row per driver id.
SELECT DISTINCT ON (id) id, first_name, last_name, available, birthdate, last_update
FROM driver_rows ORDER BY id, last_update DESC
