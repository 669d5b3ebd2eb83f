-- Validated, sensor-tagged motion records of the four sensor folders.
WITH l AS (
  SELECT path, line_no, value,
         regexp_extract(path, '^raw/(phone|watch)/(accel|gyro)/[^/._][^/]*$', 1) || '_' ||
         regexp_extract(path, '^raw/(phone|watch)/(accel|gyro)/[^/._][^/]*$', 2) AS sensor,
         regexp_replace(value, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS s
  FROM motion_lines WHERE regexp_matches(path, '^raw/(phone|watch)/(accel|gyro)/[^/._][^/]*$')
), f AS (
  SELECT *, list_transform(string_split(regexp_replace(s, ';$', ''), ','),
                           lambda x: regexp_replace(x, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g')) AS fld
  FROM l
), c AS (
  SELECT path, line_no, value, sensor, fld, length(s) <= 1 AS blank,
         len(fld) = 6
         AND regexp_full_match(fld[1], '[-+]?[0-9]+') AND TRY_CAST(fld[1] AS INTEGER) IS NOT NULL
         AND regexp_full_match(fld[3], '[-+]?[0-9]+') AND TRY_CAST(fld[3] AS BIGINT) IS NOT NULL
         AND regexp_full_match(fld[4], '(?i)[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)')
         AND regexp_full_match(fld[5], '(?i)[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)')
         AND regexp_full_match(fld[6], '(?i)[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|inf|infinity|nan)') AS ok
  FROM f
)
SELECT sensor, TRY_CAST(fld[1] AS INTEGER) AS usid, fld[2] AS action, TRY_CAST(fld[3] AS BIGINT) AS ts,
       TRY_CAST(replace(lower(fld[4]), '+', '') AS DOUBLE) AS x, TRY_CAST(replace(lower(fld[5]), '+', '') AS DOUBLE) AS y,
       TRY_CAST(replace(lower(fld[6]), '+', '') AS DOUBLE) AS z
FROM c WHERE NOT blank AND ok
