-- Typed flight rows from 29-field lines with an integer year.
SELECT file_name, line_no,
       CAST(f[1] AS INTEGER) AS year,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS month,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS day_of_month,
       f[9] AS carrier,
       CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS arr_delay,
       CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS dep_delay,
       f[17] AS origin, f[18] AS dest,
       CASE WHEN regexp_full_match(f[19], '[+-]?[0-9]+') THEN TRY_CAST(f[19] AS INTEGER) END AS distance
FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM flight_lines)
WHERE len(f) = 29 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
