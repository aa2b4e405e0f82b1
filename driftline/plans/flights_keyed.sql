-- Flight rows keyed by the leading digits of their file name.
SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '^([0-9]+)', 1), '') AS BIGINT) AS batch_key, line_no, year, month,
       day_of_month, carrier, origin, dest
FROM {{flights_refined}} r
