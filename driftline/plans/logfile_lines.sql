-- Feed-B chunks split into lines, keyed by an all-digit third field.
SELECT topic, "partition", "offset", CAST(line AS INTEGER) AS line, string_split(txt, ',')[3] AS key, txt AS line_text
FROM (
    SELECT topic, "partition", "offset", generate_subscripts(ls, 1) AS line, unnest(ls) AS txt
    FROM (
        SELECT topic, "partition", "offset",
               list_filter(list_transform(string_split(value, chr(10)),
                   lambda p: CASE WHEN p LIKE '%' || chr(13) THEN p[1:-2] ELSE p END), lambda p: p <> '') AS ls
        FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM tracking_records
              WHERE topic = 'vehicle_tracking_sysB' AND value IS NOT NULL)
    )
)
WHERE regexp_full_match(coalesce(string_split(txt, ',')[3], ''), '[0-9]+')
