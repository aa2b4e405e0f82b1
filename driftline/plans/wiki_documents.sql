-- Wiki search documents keyed by feed position.
SELECT DISTINCT ON (doc_id) doc_id, "timestamp", title, CASE WHEN length(title) <= 256 THEN title END AS title_keyword,
       comment, CASE WHEN length(comment) <= 256 THEN comment END AS comment_keyword, "user", server_name, type, bot
FROM (
    SELECT json_extract_string(j, '$.meta.topic') || '+' || json_extract_string(j, '$.meta.partition') || '+'
               || json_extract_string(j, '$.meta.offset') AS doc_id,
           make_timestamp(TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) * 1000000) AS "timestamp",
           json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.comment') AS comment,
           json_extract_string(j, '$.user') AS "user", json_extract_string(j, '$.server_name') AS server_name,
           json_extract_string(j, '$.type') AS type, TRY_CAST(json_extract_string(j, '$.bot') AS BOOLEAN) AS bot
    FROM (SELECT data::JSON AS j FROM wiki_feed
          WHERE event = 'message' AND json_valid(data) AND json_type(data::JSON) = 'OBJECT')
)
WHERE doc_id IS NOT NULL
