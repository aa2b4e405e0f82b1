-- Commit events per collection and operation in tumbling one-minute windows of capture time.
SELECT date_trunc('minute', capture_time) AS window_start, date_trunc('minute', capture_time) + INTERVAL 1 MINUTE AS window_end,
       json_extract_string(j, '$.commit.collection') AS collection, json_extract_string(j, '$.commit.operation') AS operation, count(*) AS n
FROM (SELECT capture_time, value::JSON AS j FROM (SELECT DISTINCT capture_time, value FROM social_feed) WHERE json_valid(value))
WHERE json_type(j) = 'OBJECT' AND json_extract_string(j, '$.kind') = 'commit'
  AND json_type(j, '$.commit.collection') = 'VARCHAR' AND json_type(j, '$.commit.operation') = 'VARCHAR'
GROUP BY ALL
