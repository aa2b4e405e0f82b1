-- Byte change and edits per domain and route in tumbling 60-second windows.
SELECT time_bucket(INTERVAL 60 SECOND, "timestamp") AS window_start, time_bucket(INTERVAL 60 SECOND, "timestamp") + INTERVAL 60 SECOND AS window_end,
       domain, CASE WHEN bot THEN 'bot' ELSE 'human' END AS route, CAST(sum(length_new - length_old) AS BIGINT) AS byte_change, count(*) AS edits
FROM {{wiki_changes}} w
WHERE length_old IS NOT NULL AND length_new IS NOT NULL AND bot IS NOT NULL AND domain IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
