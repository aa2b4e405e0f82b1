-- Unsafe events per event type per UTC hour, bounds as epoch millis and CET text.
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       epoch_ms(ws) AS winstart, epoch_ms(ws + INTERVAL 1 HOUR) AS winend,
       strftime(timezone('CET', ws::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S') AS wsf,
       strftime(timezone('CET', (ws + INTERVAL 1 HOUR)::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S') AS wef,
       event_type, count(*) AS nof
FROM (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS ws, event_type FROM {{unsafe_events}} u)
GROUP BY ALL
