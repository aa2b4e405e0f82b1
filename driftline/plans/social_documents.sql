-- One search document per post, latest time_us wins.
SELECT doc_id, created_at, text, CASE WHEN length(text) <= 256 THEN text END AS text_keyword, langs, tags
FROM (SELECT DISTINCT ON (doc_id) 'at://' || did || '/app.bsky.feed.post/' || rkey AS doc_id, *
      FROM {{social_posts_full}} p ORDER BY doc_id, time_us DESC)
