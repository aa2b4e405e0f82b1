-- Accepted change events of the person and address tables, with the parsed value kept as v.
SELECT topic, "partition", "offset",
       json_extract_string(v, '$.source.table') AS table_name, json_extract_string(v, '$.op') AS op,
       CAST(json_extract_string(v, '$.source.lsn') AS BIGINT) AS lsn,
       TRY_CAST(json_extract_string(v, '$.source.txId') AS BIGINT) AS tx_id,
       TRY_CAST(json_extract_string(v, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
       TRY_CAST(json_extract_string(v, '$.ts_ms') AS BIGINT) AS ts_ms,
       json_extract_string(v, '$.source.snapshot') AS snapshot,
       coalesce(TRY_CAST(json_extract_string(v, '$.after.id') AS BIGINT),
                TRY_CAST(json_extract_string(v, '$.before.id') AS BIGINT),
                TRY_CAST(json_extract_string(key::JSON, '$.id') AS BIGINT)) AS id,
       v
FROM (
    SELECT topic, "partition", "offset", key,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS v
    FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM cdc_records WHERE value IS NOT NULL)
)
WHERE v IS NOT NULL
  AND json_extract_string(v, '$.op') IN ('r', 'c', 'u', 'd')
  AND regexp_full_match(json_extract_string(v, '$.source.lsn'), '[+-]?[0-9]+')
  AND json_extract_string(v, '$.source.table') IN ('person', 'address')
