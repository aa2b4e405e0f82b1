-- Lines containing 'a' and 'b'.
SELECT n.needle, count(*) FILTER (WHERE contains(l, n.needle)) AS lines
FROM (SELECT unnest(string_split(text, chr(10))) AS l FROM documents WHERE text IS NOT NULL) t,
     (VALUES ('a'), ('b')) n(needle)
GROUP BY n.needle
