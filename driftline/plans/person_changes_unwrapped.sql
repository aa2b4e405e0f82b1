-- Person changes (one per id and lsn) flattened into rows; deletes flagged with null columns.
SELECT lsn, op, op = 'd' AS deleted, id,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.title') END AS title,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.first_name') END AS first_name,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.last_name') END AS last_name,
       CASE WHEN op <> 'd' THEN json_extract_string(v, '$.after.email') END AS email,
       CASE WHEN op <> 'd' THEN make_timestamp(TRY_CAST(json_extract_string(v, '$.after.modifieddate') AS BIGINT)) END AS modifieddate
FROM (SELECT DISTINCT ON (id, lsn) * FROM {{change_events_parsed}} e WHERE table_name = 'person')
