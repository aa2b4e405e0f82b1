-- Feed-B lines of eight fields as named JSON records without their empty cells.
SELECT topic, "partition", "offset", line,
       '{' || array_to_string(list_filter([
           CASE WHEN f[1] <> '' THEN '"system":' || to_json(f[1]) END,
           CASE WHEN f[2] <> '' THEN '"timestamp":' || to_json(f[2]) END,
           CASE WHEN f[3] <> '' THEN '"vehicleId":' || to_json(f[3]) END,
           CASE WHEN f[4] <> '' THEN '"driverId":' || to_json(f[4]) END,
           CASE WHEN f[5] <> '' THEN '"routeId":' || to_json(f[5]) END,
           CASE WHEN f[6] <> '' THEN '"eventType":' || to_json(f[6]) END,
           CASE WHEN f[7] <> '' THEN '"latLong":' || to_json(f[7]) END,
           CASE WHEN f[8] <> '' THEN '"correlationId":' || to_json(f[8]) END], lambda x: x IS NOT NULL), ',') || '}' AS record_json
FROM (SELECT topic, "partition", "offset", line, string_split(line_text, ',') AS f FROM {{logfile_lines}} l)
WHERE len(f) = 8
