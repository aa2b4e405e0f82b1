-- Last 5 records of each topic partition.
SELECT topic, "partition", "offset", "timestamp", key, value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC) AS rn
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tracking_records))
WHERE rn <= 5
