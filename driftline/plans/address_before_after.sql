-- Address creates and updates with their previous image and sorted changed columns.
WITH c AS (
    SELECT lsn, id, op,
           coalesce(json_type(v, '$.before') = 'OBJECT', false) AS has_before,
           TRY_CAST(json_extract_string(v, '$.before.person_id') AS BIGINT) AS b_person_id,
           json_extract_string(v, '$.before.street') AS b_street,
           json_extract_string(v, '$.before.zip_code') AS b_zip_code,
           json_extract_string(v, '$.before.city') AS b_city,
           make_timestamp(TRY_CAST(json_extract_string(v, '$.before.modifieddate') AS BIGINT)) AS b_modifieddate,
           TRY_CAST(json_extract_string(v, '$.after.person_id') AS BIGINT) AS a_person_id,
           json_extract_string(v, '$.after.street') AS a_street,
           json_extract_string(v, '$.after.zip_code') AS a_zip_code,
           json_extract_string(v, '$.after.city') AS a_city,
           make_timestamp(TRY_CAST(json_extract_string(v, '$.after.modifieddate') AS BIGINT)) AS a_modifieddate
    FROM (SELECT DISTINCT ON (id, lsn) * FROM {{change_events_parsed}} e WHERE table_name = 'address' AND id IS NOT NULL)
),
l AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(a_person_id) OVER w AS l_person_id, lag(a_street) OVER w AS l_street, lag(a_zip_code) OVER w AS l_zip_code, lag(a_city) OVER w AS l_city, lag(a_modifieddate) OVER w AS l_modifieddate
    FROM c WINDOW w AS (PARTITION BY id ORDER BY lsn)
),
p AS (
    SELECT *, has_before OR (prev_op IS NOT NULL AND prev_op <> 'd') AS has_prev,
           CASE WHEN has_before THEN b_person_id WHEN prev_op <> 'd' THEN l_person_id END AS p_person_id,
           CASE WHEN has_before THEN b_street WHEN prev_op <> 'd' THEN l_street END AS p_street,
           CASE WHEN has_before THEN b_zip_code WHEN prev_op <> 'd' THEN l_zip_code END AS p_zip_code,
           CASE WHEN has_before THEN b_city WHEN prev_op <> 'd' THEN l_city END AS p_city,
           CASE WHEN has_before THEN b_modifieddate WHEN prev_op <> 'd' THEN l_modifieddate END AS p_modifieddate
    FROM l WHERE op IN ('r', 'c', 'u')
)
SELECT lsn, id, op, p_person_id AS prev_person_id, p_street AS prev_street, p_zip_code AS prev_zip_code, p_city AS prev_city, p_modifieddate AS prev_modifieddate,
       CASE WHEN NOT has_prev THEN []::VARCHAR[] ELSE list_sort(list_filter([
           CASE WHEN a_city IS DISTINCT FROM p_city THEN 'city' END,
           CASE WHEN a_modifieddate IS DISTINCT FROM p_modifieddate THEN 'modifieddate' END,
           CASE WHEN a_person_id IS DISTINCT FROM p_person_id THEN 'person_id' END,
           CASE WHEN a_street IS DISTINCT FROM p_street THEN 'street' END,
           CASE WHEN a_zip_code IS DISTINCT FROM p_zip_code THEN 'zip_code' END], lambda x: x IS NOT NULL)) END AS changed_columns
FROM p
