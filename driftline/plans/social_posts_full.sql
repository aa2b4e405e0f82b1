-- Post creates and updates with extracted fields and time_us.
SELECT did, rkey, operation,
       TRY_CAST(json_extract_string(j, '$.commit.record.createdAt') AS TIMESTAMPTZ) AS created_at,
       json_extract_string(j, '$.commit.record.text') AS text,
       CASE WHEN json_type(j, '$.commit.record.langs') = 'ARRAY' THEN json_extract_string(j, '$.commit.record.langs[*]') END AS langs,
       list_transform(list_filter(json_extract(j, '$.commit.record.facets[*].features[*]'),
                                  lambda f: json_extract_string(f, '$."$type"') = 'app.bsky.richtext.facet#tag'),
                      lambda f: json_extract_string(f, '$.tag')) AS tags,
       json_extract_string(j, '$.commit.record.embed."$type"') AS embed_type,
       json_extract_string(j, '$.commit.record.reply.parent.uri') AS reply_parent_uri,
       time_us
FROM {{social_routed}} r
WHERE collection = 'app.bsky.feed.post' AND operation IN ('create', 'update')
