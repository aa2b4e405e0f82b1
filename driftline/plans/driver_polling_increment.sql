-- Distinct driver rows with 2025-10-25 < last_update <= 2025-10-26 UTC.
SELECT DISTINCT id, first_name, last_name, available, birthdate, last_update FROM driver_rows
WHERE last_update > TIMESTAMPTZ '2025-10-25 00:00:00+00' AND last_update <= TIMESTAMPTZ '2025-10-26 00:00:00+00'
