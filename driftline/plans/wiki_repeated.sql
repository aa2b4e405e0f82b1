-- Users editing one page more than once in a 300-second window on one domain.
SELECT ws AS window_start, ws + INTERVAL 300 SECOND AS window_end, "user", uri, count(*) AS n
FROM (SELECT time_bucket(INTERVAL 300 SECOND, "timestamp") AS ws, "user", uri FROM {{wiki_changes}} w
      WHERE domain = 'en.encyclo.example' AND "user" IS NOT NULL AND uri IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY ALL HAVING count(*) > 1
