-- Keys whose last delivered write is not the surviving write and differs from it.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY sensor, action, window_start
                               ORDER BY batch_id DESC, written_at DESC, write_id DESC) AS rs,
            row_number() OVER (PARTITION BY sensor, action, window_start
                               ORDER BY written_at DESC, write_id DESC) AS rl
  FROM stat_writes
), surv AS (SELECT * FROM s WHERE rs = 1), last AS (SELECT * FROM s WHERE rl = 1)
SELECT a.sensor, a.action, a.window_start AT TIME ZONE 'UTC' AS window_start,
       a.write_id AS survivor_write_id, a.batch_id AS survivor_batch_id,
       b.write_id AS last_write_id, b.batch_id AS last_batch_id
FROM surv a JOIN last b
  ON a.sensor IS NOT DISTINCT FROM b.sensor AND a.action IS NOT DISTINCT FROM b.action
 AND a.window_start = b.window_start
WHERE a.write_id <> b.write_id
  AND (a.avg_magnitude IS DISTINCT FROM b.avg_magnitude OR a.sma IS DISTINCT FROM b.sma
       OR a.std_x IS DISTINCT FROM b.std_x OR a.std_y IS DISTINCT FROM b.std_y OR a.std_z IS DISTINCT FROM b.std_z
       OR a.range_x IS DISTINCT FROM b.range_x OR a.range_y IS DISTINCT FROM b.range_y
       OR a.range_z IS DISTINCT FROM b.range_z OR a.unique_users IS DISTINCT FROM b.unique_users
       OR a.sample_cnt IS DISTINCT FROM b.sample_cnt)
