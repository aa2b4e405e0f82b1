-- Current address table from its changes in lsn order.
SELECT id, person_id, street, zip_code, city, modifieddate
FROM (
    SELECT DISTINCT ON (id) id, op,
           TRY_CAST(json_extract_string(v, '$.after.person_id') AS BIGINT) AS person_id,
           json_extract_string(v, '$.after.street') AS street,
           json_extract_string(v, '$.after.zip_code') AS zip_code,
           json_extract_string(v, '$.after.city') AS city,
           make_timestamp(TRY_CAST(json_extract_string(v, '$.after.modifieddate') AS BIGINT)) AS modifieddate
    FROM (SELECT DISTINCT ON (id, lsn) * FROM {{change_events_parsed}} e WHERE table_name = 'address')
    ORDER BY id, lsn DESC
)
WHERE op <> 'd'
