-- Posts mentioning tracked terms as whole words.
SELECT did, rkey, kw AS keyword, text
FROM {{social_posts}} p, (VALUES ('rain'), ('music'), ('café')) k(kw)
WHERE text IS NOT NULL
  AND regexp_matches(lower(nfc_normalize(text)), '(^|[^\p{L}\p{Nd}_])' || lower(nfc_normalize(kw)) || '($|[^\p{L}\p{Nd}_])')
