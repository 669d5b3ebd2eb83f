-- The surviving write per key of the signal statistics write log.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor, action, window_start
                               ORDER BY batch_id DESC, written_at DESC, write_id DESC) AS rn
  FROM stat_writes
)
SELECT sensor, action, window_start AT TIME ZONE 'UTC' AS window_start, avg_magnitude, sma, std_x, std_y, std_z,
       range_x, range_y, range_z, unique_users, sample_cnt, batch_id, write_id
FROM ranked WHERE rn = 1
