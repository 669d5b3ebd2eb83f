-- Accelerometer records with the nearest gyroscope record of the partner file, at most 50,000,000 ticks away.
WITH l AS (
  SELECT path, line_no,
         regexp_replace(value, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS s
  FROM motion_lines WHERE regexp_matches(path, '^raw/(phone|watch)/(accel|gyro)/[^/._][^/]*$')
), f AS (
  SELECT *, list_transform(string_split(regexp_replace(s, ';$', ''), ','),
                           lambda x: regexp_replace(x, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g')) AS fld
  FROM l WHERE length(s) > 1
), r AS (
  SELECT row_number() OVER () AS id, path, line_no, split_part(path, '/', 2) AS device, split_part(path, '/', 3) AS kind,
         TRY_CAST(fld[1] AS INTEGER) AS usid, fld[2] AS action, TRY_CAST(fld[3] AS BIGINT)::HUGEINT AS ts,
         TRY_CAST(fld[4] AS DOUBLE) AS x, TRY_CAST(fld[5] AS DOUBLE) AS y, TRY_CAST(fld[6] AS DOUBLE) AS z
  FROM f
  WHERE len(fld) = 6
    AND regexp_full_match(fld[1], '[-+]?[0-9]+') AND TRY_CAST(fld[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(fld[3], '[-+]?[0-9]+') AND TRY_CAST(fld[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(fld[4], '(?i)[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)')
    AND regexp_full_match(fld[5], '(?i)[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)')
    AND regexp_full_match(fld[6], '(?i)[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)')
), t AS (
  SELECT *, ts - first_value(ts) OVER (PARTITION BY path, usid, action ORDER BY line_no) AS elapsed FROM r
), pairs AS (
  SELECT a.*, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z,
         row_number() OVER (PARTITION BY a.id ORDER BY abs(a.elapsed - g.elapsed), g.elapsed, g.line_no) AS place
  FROM t a LEFT JOIN t g ON g.kind = 'gyro' AND g.path = replace(a.path, 'accel', 'gyro') AND g.usid = a.usid
                        AND g.action = a.action AND abs(a.elapsed - g.elapsed) <= 50000000
  WHERE a.kind = 'accel'
)
SELECT path, line_no, device, usid, action, elapsed::DECIMAL(20, 0) AS elapsed, x, y, z, gyro_x, gyro_y, gyro_z
FROM pairs WHERE place = 1
