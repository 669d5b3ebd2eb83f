-- The eleven cleaned columns of every record line of a file whose header keeps a column.
WITH split AS (
  SELECT path, line_no, value,
         regexp_extract_all(',' || CASE WHEN line_no = 1 THEN regexp_replace(value, '^\x{FEFF}', '') ELSE value END,
                            ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS raw_cells
  FROM weather_lines
), cells AS (
  SELECT path, line_no, value,
         list_transform(raw_cells, lambda c: CASE WHEN starts_with(c, '"')
             THEN replace(regexp_extract(c, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"') || regexp_extract(c, '^"((?:[^"]|"")*)"?(.*)$', 2)
             ELSE c END) AS cells
  FROM split
), header AS (
  SELECT path, list_transform(cells, lambda c: lower(regexp_replace(c, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'))) AS names
  FROM cells WHERE line_no = 1
), kept AS (
  SELECT unnest(['indicativo', 'nombre', 'provincia', 'altitud', 'tmed', 'prec', 'dir', 'velmedia', 'racha',
                 'hrmedia', 'sol']) AS column_name
), header_map AS (
  SELECT h.path, k.column_name,
         CASE WHEN list_position(list_reverse(h.names), k.column_name) > 0
              THEN len(h.names) - list_position(list_reverse(h.names), k.column_name) + 1 END AS position,
         len(list_filter(h.names, lambda n: n = k.column_name)) AS matches
  FROM header h CROSS JOIN kept k
), files AS (
  SELECT path FROM header_map GROUP BY path HAVING count(position) > 0
), picked AS (
  SELECT c.path, c.line_no, m.column_name,
         CASE WHEN lower(s) IN ('', 'null', 'none', 'nan', '-', 'varias') THEN NULL ELSE s END AS cell
  FROM (SELECT * FROM cells WHERE line_no > 1 AND value <> '') c
  JOIN files f ON c.path = f.path
  JOIN header_map m ON c.path = m.path,
  LATERAL (SELECT regexp_replace(c.cells[m.position], '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g') AS s)
), typed AS (
  SELECT path, line_no, column_name, cell,
         CASE WHEN d LIKE '%.%' AND regexp_full_match(d, '[-+]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                   THEN TRY_CAST(d AS DOUBLE)
              WHEN d NOT LIKE '%.%' AND regexp_full_match(d, '[-+]?[0-9]+') THEN TRY_CAST(d AS DOUBLE)
              ELSE TRY_CAST(NULLIF(regexp_extract(d, '^[-+]?[0-9]*\.?[0-9]+', 0), '') AS DOUBLE) END AS num,
         CASE WHEN d NOT LIKE '%.%' AND regexp_full_match(d, '[-+]?[0-9]+') THEN TRY_CAST(d AS INTEGER) END AS exact_int
  FROM (SELECT *, replace(cell, ',', '.') AS d FROM picked)
), clean AS (
  SELECT path, line_no,
         max(cell) FILTER (WHERE column_name = 'indicativo') AS indicativo,
         max(cell) FILTER (WHERE column_name = 'nombre') AS nombre,
         max(cell) FILTER (WHERE column_name = 'provincia') AS provincia,
         max(coalesce(exact_int, TRY_CAST(trunc(num) AS INTEGER))) FILTER (WHERE column_name = 'altitud') AS altitud,
         max(num) FILTER (WHERE column_name = 'tmed') AS tmed,
         max(num) FILTER (WHERE column_name = 'prec') AS prec,
         max(coalesce(exact_int, TRY_CAST(trunc(num) AS INTEGER))) FILTER (WHERE column_name = 'dir') AS dir,
         max(num) FILTER (WHERE column_name = 'velmedia') AS velmedia,
         max(num) FILTER (WHERE column_name = 'racha') AS racha,
         max(coalesce(exact_int, TRY_CAST(trunc(num) AS INTEGER))) FILTER (WHERE column_name = 'hrmedia') AS hrmedia,
         max(num) FILTER (WHERE column_name = 'sol') AS sol
  FROM typed GROUP BY path, line_no
)
SELECT indicativo, nombre, provincia, altitud, tmed, prec, dir, velmedia, racha, hrmedia, sol FROM clean
