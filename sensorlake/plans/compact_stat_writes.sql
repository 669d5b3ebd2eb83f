-- The surviving write per key, with all of its columns.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor, action, window_start
                               ORDER BY batch_id DESC, written_at DESC, write_id DESC) AS rn
  FROM stat_writes
)
SELECT write_id, batch_id, written_at AT TIME ZONE 'UTC' AS written_at, sensor, action,
       window_start AT TIME ZONE 'UTC' AS window_start, avg_magnitude, sma, std_x, std_y, std_z,
       range_x, range_y, range_z, unique_users, sample_cnt
FROM ranked WHERE rn = 1
