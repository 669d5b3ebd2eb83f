-- Motion records that the files and topic smart hold a different number of times.
WITH topic_messages AS (
  SELECT topic, part_no, msg_offset, arrival_time, payload FROM keyed_messages
), sides AS (
  SELECT sensor, usid, action, ts, x + 0.0 AS x, y + 0.0 AS y, z + 0.0 AS z, 1 AS f, 0 AS t FROM (
{{ingest_motion}}
  )
  UNION ALL
  SELECT sensor, usid, action, ts, x + 0.0, y + 0.0, z + 0.0, 0, 1 FROM (
{{motion_raw}}
  )
)
SELECT sensor, usid, action, ts, x, y, z, sum(f) AS in_files, sum(t) AS in_topic
FROM sides GROUP BY sensor, usid, action, ts, x, y, z HAVING sum(f) <> sum(t)
