-- Extracted post fields.
SELECT did, rkey, operation, created_at, text, langs, tags, embed_type, reply_parent_uri FROM {{social_posts_full}} p
