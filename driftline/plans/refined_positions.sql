-- Refined vehicle positions from the raw telemetry log (both feeds), one row per accepted line.
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value
    FROM tracking_records WHERE value IS NOT NULL
),
a_raw AS (
    SELECT topic, "partition", "offset", 1 AS line,
           CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM rec WHERE topic = 'vehicle_tracking_sysA'
),
a_map AS (
    SELECT *, map_from_entries(list_transform(json_keys(j),
              lambda k: {'k': lower(k), 'v': json_extract_string(j, '$."' || k || '"')})) AS m
    FROM a_raw WHERE j IS NOT NULL
),
a AS (
    SELECT topic, "partition", "offset", line, 'Tracking_SysA' AS source,
           m['timestamp'] AS ts, m['truckid'] AS veh, m['driverid'] AS drv, m['routeid'] AS rte,
           m['eventtype'] AS et, TRY_CAST(m['latitude'] AS DOUBLE) AS lat,
           TRY_CAST(m['longitude'] AS DOUBLE) AS lon, m['correlationid'] AS cid
    FROM a_map
),
b_lines AS (
    SELECT topic, "partition", "offset", generate_subscripts(ls, 1) AS line, unnest(ls) AS txt
    FROM (
        SELECT topic, "partition", "offset",
               list_filter(list_transform(string_split(value, chr(10)),
                   lambda p: CASE WHEN p LIKE '%' || chr(13) THEN p[1:-2] ELSE p END), lambda p: p <> '') AS ls
        FROM rec WHERE topic = 'vehicle_tracking_sysB'
    )
),
b AS (
    SELECT topic, "partition", "offset", line, 'Tracking_SysB' AS source,
           f[2] AS ts, f[3] AS veh, f[4] AS drv, f[5] AS rte, f[6] AS et,
           CASE WHEN len(string_split(f[7], ':')) = 2
                 AND TRY_CAST(string_split(f[7], ':')[1] AS DOUBLE) IS NOT NULL
                 AND TRY_CAST(string_split(f[7], ':')[2] AS DOUBLE) IS NOT NULL
                THEN TRY_CAST(string_split(f[7], ':')[1] AS DOUBLE) END AS lat,
           CASE WHEN len(string_split(f[7], ':')) = 2
                 AND TRY_CAST(string_split(f[7], ':')[1] AS DOUBLE) IS NOT NULL
                 AND TRY_CAST(string_split(f[7], ':')[2] AS DOUBLE) IS NOT NULL
                THEN TRY_CAST(string_split(f[7], ':')[2] AS DOUBLE) END AS lon,
           f[8] AS cid
    FROM (SELECT *, string_split(txt, ',') AS f FROM b_lines) WHERE len(f) = 8
),
u AS (SELECT * FROM a UNION ALL SELECT * FROM b)
SELECT topic, "partition", "offset", CAST(line AS INTEGER) AS line,
       CAST(TRY_CAST(veh AS BIGINT) AS VARCHAR) AS rowkey, source,
       make_timestamp(TRY_CAST(ts AS BIGINT) * 1000) AS event_time,
       TRY_CAST(veh AS BIGINT) AS vehicle_id,
       CASE WHEN regexp_full_match(drv, '[+-]?[0-9]+') THEN TRY_CAST(drv AS BIGINT) END AS driver_id,
       CASE WHEN regexp_full_match(rte, '[+-]?[0-9]+') THEN TRY_CAST(rte AS BIGINT) END AS route_id,
       NULLIF(et, '') AS event_type, lat AS latitude, lon AS longitude, cid AS correlation_id
FROM u
WHERE regexp_full_match(ts, '[+-]?[0-9]+') AND regexp_full_match(veh, '[+-]?[0-9]+')
