-- Punctuality per carrier and month; lines equal in their text are one flight.
SELECT TRY_CAST(f[1] AS INTEGER) AS year, TRY_CAST(f[2] AS INTEGER) AS month, f[9] AS carrier, count(*) AS flights,
       count(*) FILTER (WHERE f[22] = '1') AS cancelled, count(TRY_CAST(f[15] AS INTEGER)) AS landed,
       count(*) FILTER (WHERE TRY_CAST(f[15] AS INTEGER) < 15) AS on_time, avg(TRY_CAST(f[15] AS INTEGER)) AS avg_arr_delay
FROM (SELECT string_split(line, ',') AS f FROM (SELECT DISTINCT line FROM flight_lines))
WHERE len(f) = 29 AND regexp_full_match(f[1], '[+-]?[0-9]+')
GROUP BY ALL
