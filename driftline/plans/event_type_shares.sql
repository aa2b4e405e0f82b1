-- Pie tile data per hourly window.
SELECT winstart, list(event_type ORDER BY event_type) AS event_types, list(nof ORDER BY event_type) AS counts,
       map(list(event_type ORDER BY event_type), list(nof ORDER BY event_type)) AS counts_map
FROM {{unsafe_counts_hourly}} h GROUP BY winstart
