-- Messages per sensor, action and one-minute arrival window of topic smart.
WITH smart AS (
  SELECT part_no, msg_offset, arrival_time, TRY(decode(payload)) AS txt
  FROM topic_messages WHERE topic = 'smart'
), obj AS (
  SELECT * FROM smart WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), raw AS (
  SELECT part_no, msg_offset, arrival_time,
         json_extract_string(txt, '$.sensor') AS sensor, json_extract_string(txt, '$.usid') AS usid_s,
         json_extract_string(txt, '$.action') AS action, json_extract_string(txt, '$.ts') AS ts_s,
         json_extract_string(txt, '$.x') AS x_s, json_extract_string(txt, '$.y') AS y_s,
         json_extract_string(txt, '$.z') AS z_s
  FROM obj
), motion AS (
  SELECT part_no, msg_offset, arrival_time, sensor,
         CASE WHEN regexp_full_match(usid_s, '[-+]?[0-9]+') THEN TRY_CAST(usid_s AS INTEGER)
              ELSE TRY_CAST(trunc(TRY_CAST(usid_s AS DOUBLE)) AS INTEGER) END AS usid,
         action,
         CASE WHEN regexp_full_match(ts_s, '[-+]?[0-9]+') THEN TRY_CAST(ts_s AS BIGINT)
              ELSE TRY_CAST(trunc(TRY_CAST(ts_s AS DOUBLE)) AS BIGINT) END AS ts,
         TRY_CAST(x_s AS DOUBLE) AS x, TRY_CAST(y_s AS DOUBLE) AS y, TRY_CAST(z_s AS DOUBLE) AS z,
         date_trunc('minute', arrival_time AT TIME ZONE 'UTC') AS window_start
  FROM raw
)
SELECT sensor, action, count(*) AS cnt, window_start FROM motion GROUP BY sensor, action, window_start
