-- Flights per year and in total.
SELECT year, count(*) AS n FROM {{flights_refined}} r WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT NULL, count(*) FROM {{flights_refined}} t
