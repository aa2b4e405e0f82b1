-- Posts per folded hashtag per UTC hour.
SELECT hour_start, tag, count(*) AS n
FROM (SELECT DISTINCT doc_id, time_bucket(INTERVAL 1 HOUR, created_at) AS hour_start, lower(nfc_normalize(t)) AS tag
      FROM (SELECT doc_id, created_at, unnest(tags) AS t FROM {{social_documents}} d WHERE created_at IS NOT NULL)
      WHERE t IS NOT NULL)
GROUP BY ALL
