-- Person creates and updates with their previous image and sorted changed columns.
WITH c AS (
    SELECT lsn, id, op,
           coalesce(json_type(v, '$.before') = 'OBJECT', false) AS has_before,
           json_extract_string(v, '$.before.title') AS b_title, json_extract_string(v, '$.before.first_name') AS b_first_name,
           json_extract_string(v, '$.before.last_name') AS b_last_name, json_extract_string(v, '$.before.email') AS b_email,
           make_timestamp(TRY_CAST(json_extract_string(v, '$.before.modifieddate') AS BIGINT)) AS b_modifieddate,
           json_extract_string(v, '$.after.title') AS a_title, json_extract_string(v, '$.after.first_name') AS a_first_name,
           json_extract_string(v, '$.after.last_name') AS a_last_name, json_extract_string(v, '$.after.email') AS a_email,
           make_timestamp(TRY_CAST(json_extract_string(v, '$.after.modifieddate') AS BIGINT)) AS a_modifieddate
    FROM (SELECT DISTINCT ON (id, lsn) * FROM {{change_events_parsed}} e WHERE table_name = 'person' AND id IS NOT NULL)
),
l AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(a_title) OVER w AS l_title, lag(a_first_name) OVER w AS l_first_name,
           lag(a_last_name) OVER w AS l_last_name, lag(a_email) OVER w AS l_email, lag(a_modifieddate) OVER w AS l_modifieddate
    FROM c WINDOW w AS (PARTITION BY id ORDER BY lsn)
),
p AS (
    SELECT *, has_before OR (prev_op IS NOT NULL AND prev_op <> 'd') AS has_prev,
           CASE WHEN has_before THEN b_title WHEN prev_op <> 'd' THEN l_title END AS p_title,
           CASE WHEN has_before THEN b_first_name WHEN prev_op <> 'd' THEN l_first_name END AS p_first_name,
           CASE WHEN has_before THEN b_last_name WHEN prev_op <> 'd' THEN l_last_name END AS p_last_name,
           CASE WHEN has_before THEN b_email WHEN prev_op <> 'd' THEN l_email END AS p_email,
           CASE WHEN has_before THEN b_modifieddate WHEN prev_op <> 'd' THEN l_modifieddate END AS p_modifieddate
    FROM l WHERE op IN ('r', 'c', 'u')
)
SELECT lsn, id, op, p_title AS prev_title, p_first_name AS prev_first_name, p_last_name AS prev_last_name,
       p_email AS prev_email, p_modifieddate AS prev_modifieddate,
       CASE WHEN NOT has_prev THEN []::VARCHAR[] ELSE list_sort(list_filter([
           CASE WHEN a_email IS DISTINCT FROM p_email THEN 'email' END,
           CASE WHEN a_first_name IS DISTINCT FROM p_first_name THEN 'first_name' END,
           CASE WHEN a_last_name IS DISTINCT FROM p_last_name THEN 'last_name' END,
           CASE WHEN a_modifieddate IS DISTINCT FROM p_modifieddate THEN 'modifieddate' END,
           CASE WHEN a_title IS DISTINCT FROM p_title THEN 'title' END], lambda x: x IS NOT NULL)) END AS changed_columns
FROM p
