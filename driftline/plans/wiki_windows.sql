-- Changes per type in 20-second windows.
SELECT ws AS window_start, ws + INTERVAL 20 SECOND AS window_end, type, count(*) AS n
FROM (SELECT time_bucket(INTERVAL 20 SECOND, "timestamp") AS ws, type FROM {{wiki_changes}} w
      WHERE type IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY ALL
