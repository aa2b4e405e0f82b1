-- Outer rings of all current shipments with a valid polygon.
WITH ring_text AS (
    SELECT vehicle_id, shipment_id,
           regexp_extract(target_wkt, '(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)', 1) AS body,
           regexp_matches(target_wkt, '(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)') AS is_poly
    FROM {{shipments_current}} s 
),
verts AS (
    SELECT vehicle_id, shipment_id, is_poly,
           list_transform(string_split_regex(trim(body), '\s*,\s*'), lambda p: string_split_regex(trim(p), '\s+')) AS pairs
    FROM ring_text
),
rings AS (
    SELECT vehicle_id, shipment_id, is_poly,
           list_transform(pairs, lambda p: CASE WHEN len(p) = 2 THEN {'lon': TRY_CAST(p[1] AS DOUBLE), 'lat': TRY_CAST(p[2] AS DOUBLE)}
                                           ELSE {'lon': NULL::DOUBLE, 'lat': NULL::DOUBLE} END) AS vs
    FROM verts
),
valid AS (
    SELECT vehicle_id, shipment_id,
           CASE WHEN vs[1] = vs[-1] THEN vs ELSE list_append(vs, vs[1]) END AS ring
    FROM rings
    WHERE is_poly AND len(list_filter(vs, lambda v: v.lon IS NULL OR v.lat IS NULL)) = 0
      AND len(list_distinct(vs)) >= 3
)
SELECT * FROM valid
