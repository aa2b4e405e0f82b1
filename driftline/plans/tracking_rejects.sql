-- Telemetry lines and objects that fail to decode, with the first failing check.
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
    FROM tracking_records WHERE value IS NOT NULL
),
a AS (
    SELECT topic, "partition", "offset", 1 AS line, value AS raw_text,
           CASE WHEN json_valid(value) THEN (CASE WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END) END AS j
    FROM rec WHERE topic = 'vehicle_tracking_sysA'
),
a_m AS (
    SELECT *, CASE WHEN j IS NOT NULL THEN map_from_entries(list_transform(json_keys(j),
              lambda k: {'k': lower(k), 'v': json_extract_string(j, '$."' || k || '"')})) END AS m
    FROM a
),
b AS (
    SELECT topic, "partition", "offset", generate_subscripts(ls, 1) AS line, unnest(ls) AS raw_text
    FROM (SELECT topic, "partition", "offset",
                 list_filter(list_transform(string_split(value, chr(10)),
                     lambda p: CASE WHEN p LIKE '%' || chr(13) THEN p[1:-2] ELSE p END), lambda p: p <> '') AS ls
          FROM rec WHERE topic = 'vehicle_tracking_sysB')
)
SELECT topic, "partition", "offset", CAST(line AS INTEGER) AS line, raw_text, reason FROM (
    SELECT topic, "partition", "offset", line, raw_text,
           CASE WHEN m IS NULL THEN 'malformed'
                WHEN NOT coalesce(regexp_full_match(m['timestamp'], '[+-]?[0-9]+'), false) THEN 'timestamp'
                WHEN NOT coalesce(regexp_full_match(m['truckid'], '[+-]?[0-9]+'), false) THEN 'vehicle' END AS reason
    FROM a_m
    UNION ALL
    SELECT topic, "partition", "offset", line, raw_text,
           CASE WHEN len(string_split(raw_text, ',')) <> 8 THEN 'fields'
                WHEN NOT regexp_full_match(string_split(raw_text, ',')[2], '[+-]?[0-9]+') THEN 'timestamp'
                WHEN NOT regexp_full_match(string_split(raw_text, ',')[3], '[+-]?[0-9]+') THEN 'vehicle' END
    FROM b
)
WHERE reason IS NOT NULL
