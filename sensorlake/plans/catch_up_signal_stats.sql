-- The index as it stands, with the windows of unread messages computed anew over all their messages.
WITH computed AS (
{{signal_stats}}
), unread AS (
{{resume_signal_stats}}
), kept AS (
{{read_latest_stats}}
), replaced AS (
  SELECT c.* FROM computed c JOIN unread u ON c.sensor IS NOT DISTINCT FROM u.sensor
    AND c.action IS NOT DISTINCT FROM u.action AND c.window_start = u.window_start
)
SELECT * FROM replaced
UNION ALL
SELECT sensor, action, avg_magnitude, sma, std_x, std_y, std_z, range_x, range_y, range_z, unique_users, sample_cnt,
       window_start
FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM replaced r WHERE r.sensor IS NOT DISTINCT FROM k.sensor AND r.action IS NOT DISTINCT FROM k.action
    AND r.window_start = k.window_start)
