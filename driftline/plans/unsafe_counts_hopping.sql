-- Unsafe events per type in 60-minute windows starting every 30 minutes.
SELECT ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, event_type, count(*) AS nof
FROM (
    SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS ws, event_type FROM {{unsafe_events}} a
    UNION ALL
    SELECT time_bucket(INTERVAL 30 MINUTE, event_time) - INTERVAL 30 MINUTE AS ws, event_type FROM {{unsafe_events}} b
)
GROUP BY ALL
