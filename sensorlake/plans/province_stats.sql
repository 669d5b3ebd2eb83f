-- Readings, mean temperature, total rain and peak gust per province and minute of topic aemet.
WITH aemet AS (
  SELECT part_no, msg_offset, arrival_time, TRY(decode(payload)) AS txt
  FROM topic_messages WHERE topic = 'aemet'
), obj AS (
  SELECT * FROM aemet WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), weather AS (
  SELECT part_no, msg_offset, arrival_time,
         json_extract_string(txt, '$.provincia') AS provincia,
         TRY_CAST(json_extract_string(txt, '$.tmed') AS DOUBLE) AS tmed,
         TRY_CAST(json_extract_string(txt, '$.prec') AS DOUBLE) AS prec,
         TRY_CAST(json_extract_string(txt, '$.racha') AS DOUBLE) AS racha,
         date_trunc('minute', arrival_time AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end_ts
  FROM obj
)
SELECT provincia, strftime(window_end_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS window_end, count(*) AS num_lecturas,
       avg(tmed) AS tmed_promedio, sum(coalesce(prec, 0.0)) AS prec_acumulada, max(racha) AS racha_maxima
FROM weather GROUP BY provincia, window_end_ts
