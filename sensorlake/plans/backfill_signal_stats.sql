-- Index rows outside [10:00, 11:00) from the write log, plus recomputed rows inside it.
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
), current AS (
  SELECT sensor, action, window_start,
         arg_max(struct_pack(avg_magnitude, sma, std_x, std_y, std_z, range_x, range_y, range_z, unique_users, sample_cnt),
                 (batch_id, written_at, write_id)) AS s
  FROM stat_writes GROUP BY sensor, action, window_start
)
SELECT sensor, action, s.avg_magnitude, s.sma, s.std_x, s.std_y, s.std_z, s.range_x, s.range_y, s.range_z,
       s.unique_users, s.sample_cnt, window_start AT TIME ZONE 'UTC' AS window_start
FROM current
WHERE NOT (window_start >= TIMESTAMPTZ '2026-03-02 10:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-02 11:00:00+00')
UNION ALL
SELECT sensor, action,
       avg(sqrt(x * x + y * y + z * z)) AS avg_magnitude,
       avg((abs(x) + abs(y) + abs(z)) / 3) AS sma,
       coalesce(max(CASE WHEN isnan(x) OR isinf(x) THEN 'NaN'::DOUBLE END), stddev_pop(x)) AS std_x, coalesce(max(CASE WHEN isnan(y) OR isinf(y) THEN 'NaN'::DOUBLE END), stddev_pop(y)) AS std_y, coalesce(max(CASE WHEN isnan(z) OR isinf(z) THEN 'NaN'::DOUBLE END), stddev_pop(z)) AS std_z,
       max(x) - min(x) AS range_x, max(y) - min(y) AS range_y, max(z) - min(z) AS range_z,
       count(DISTINCT usid) AS unique_users, count(*) AS sample_cnt, window_start
FROM motion WHERE window_start >= TIMESTAMP '2026-03-02 10:00:00' AND window_start < TIMESTAMP '2026-03-02 11:00:00'
GROUP BY sensor, action, window_start
