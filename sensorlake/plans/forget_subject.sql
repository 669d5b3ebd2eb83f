-- Rows of the four motion tables that vanish, change and stay when subject 1600 is erased.
WITH smart AS (
  SELECT arrival_time, TRY(decode(payload)) AS txt FROM topic_messages WHERE topic = 'smart'
), obj AS (
  SELECT * FROM smart WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), raw AS (
  SELECT arrival_time, json_extract_string(txt, '$.sensor') AS sensor, json_extract_string(txt, '$.action') AS action,
         json_extract_string(txt, '$.usid') AS usid_s
  FROM obj
), motion AS (
  SELECT sensor, action, date_trunc('minute', arrival_time AT TIME ZONE 'UTC') AS window_start,
         coalesce(CASE WHEN regexp_full_match(usid_s, '[-+]?[0-9]+') THEN TRY_CAST(usid_s AS INTEGER)
                       ELSE TRY_CAST(trunc(TRY_CAST(usid_s AS DOUBLE)) AS INTEGER) END = 1600, false) AS own
  FROM raw
), groups AS (
  SELECT bool_and(own) AS gone, bool_or(own) AND NOT bool_and(own) AS cut FROM motion GROUP BY sensor, action, window_start
), messages AS (
  SELECT count(*) FILTER (own) AS removed, 0 AS changed, count(*) FILTER (NOT own) AS kept FROM motion
), windows AS (
  SELECT count(*) FILTER (gone) AS removed, count(*) FILTER (cut) AS changed, count(*) FILTER (NOT gone AND NOT cut) AS kept FROM groups
)
SELECT unnest(['data', 'archive']) AS target, * FROM messages
UNION ALL
SELECT unnest(['activity_count', 'signal_stats']), * FROM windows
