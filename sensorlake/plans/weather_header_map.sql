-- Per CSV file and whitelisted column: position of the last header cell with that name.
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
)
SELECT path, column_name, CAST(position AS INTEGER) AS position, CAST(matches AS INTEGER) AS matches FROM header_map
