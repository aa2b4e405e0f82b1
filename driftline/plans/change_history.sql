-- Changes per table, UTC commit day and operation.
SELECT table_name, CAST(make_timestamp(source_ts_ms * 1000) AS DATE) AS day, op, count(*) AS n,
       min(lsn) AS first_lsn, max(lsn) AS last_lsn
FROM (SELECT DISTINCT ON (table_name, id, lsn) * FROM {{change_events}} e)
GROUP BY ALL
