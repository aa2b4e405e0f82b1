-- Commit events of the five routed collections.
SELECT capture_time, json_extract_string(j, '$.did') AS did, TRY_CAST(json_extract_string(j, '$.time_us') AS BIGINT) AS time_us,
       json_extract_string(j, '$.commit.collection') AS collection, json_extract_string(j, '$.commit.operation') AS operation,
       json_extract_string(j, '$.commit.rkey') AS rkey, value, j
FROM (SELECT capture_time, value, value::JSON AS j FROM (SELECT DISTINCT capture_time, value FROM social_feed)
      WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT')
WHERE json_extract_string(j, '$.kind') = 'commit'
  AND json_extract_string(j, '$.commit.collection') IN ('app.bsky.feed.post', 'app.bsky.feed.repost', 'app.bsky.feed.like',
                                                         'app.bsky.graph.follow', 'app.bsky.actor.profile')
