-- Flights per route.
SELECT origin, dest, count(*) AS n FROM {{flights_refined}} r WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
