-- Wiki change messages with object data, keyed by server name.
SELECT json_extract_string(j, '$.server_name') AS key, TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) AS change_id,
       json_extract_string(j, '$.type') AS type, TRY_CAST(json_extract_string(j, '$.namespace') AS INTEGER) AS namespace,
       json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.comment') AS comment,
       json_extract_string(j, '$.user') AS "user", TRY_CAST(json_extract_string(j, '$.bot') AS BOOLEAN) AS bot,
       json_extract_string(j, '$.wiki') AS wiki, json_extract_string(j, '$.server_url') AS server_url,
       make_timestamp(TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) * 1000000) AS "timestamp",
       TRY_CAST(json_extract_string(j, '$.length.old') AS BIGINT) AS length_old,
       TRY_CAST(json_extract_string(j, '$.length.new') AS BIGINT) AS length_new,
       json_extract_string(j, '$.meta.uri') AS uri, json_extract_string(j, '$.meta.domain') AS domain
FROM (SELECT data::JSON AS j FROM wiki_feed
      WHERE event = 'message' AND json_valid(data) AND json_type(data::JSON) = 'OBJECT')
