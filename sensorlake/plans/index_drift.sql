-- Keys where the signal statistics index and a recount from topic smart disagree.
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
), recount AS (
  SELECT sensor, action, window_start, count(*) AS topic_samples, count(DISTINCT usid) AS topic_users
  FROM motion GROUP BY sensor, action, window_start
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor, action, window_start
                               ORDER BY batch_id DESC, written_at DESC, write_id DESC) AS rn
  FROM stat_writes
), idx AS (
  SELECT sensor, action, window_start AT TIME ZONE 'UTC' AS window_start,
         sample_cnt AS index_samples, unique_users AS index_users
  FROM ranked WHERE rn = 1
)
SELECT coalesce(i.sensor, r.sensor) AS sensor, coalesce(i.action, r.action) AS action,
       coalesce(i.window_start, r.window_start) AS window_start,
       CASE WHEN r.window_start IS NULL THEN 'only_in_index'
            WHEN i.window_start IS NULL THEN 'only_in_topic'
            ELSE 'counts_differ' END AS status,
       i.index_samples, r.topic_samples, i.index_users, r.topic_users
FROM idx i FULL OUTER JOIN recount r
  ON i.sensor IS NOT DISTINCT FROM r.sensor AND i.action IS NOT DISTINCT FROM r.action
 AND i.window_start = r.window_start
WHERE r.window_start IS NULL OR i.window_start IS NULL
   OR i.index_samples IS DISTINCT FROM r.topic_samples OR i.index_users IS DISTINCT FROM r.topic_users
