-- Captures whose value is not a JSON object.
SELECT capture_time, value AS raw_value FROM (SELECT DISTINCT capture_time, value FROM social_feed)
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END, false)
