-- Posts created in the 15 minutes before 2025-10-27 12:00 UTC.
SELECT * FROM {{social_posts}} p
WHERE created_at >= TIMESTAMPTZ '2025-10-27 11:45:00+00' AND created_at < TIMESTAMPTZ '2025-10-27 12:00:00+00'
