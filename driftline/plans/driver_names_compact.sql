-- Current driver names with every whitespace character removed (no-break spaces kept).
SELECT id,
       regexp_replace(first_name, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]', '', 'g') AS first_name,
       regexp_replace(last_name, '[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]', '', 'g') AS last_name
FROM {{driver_current}} d
