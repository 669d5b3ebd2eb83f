-- Province names of topic aemet that differ only in case, accents or surrounding white space.
WITH aemet AS (
  SELECT TRY(decode(payload)) AS txt FROM topic_messages WHERE topic = 'aemet'
), names AS (
  SELECT json_extract_string(txt, '$.provincia') AS provincia
  FROM aemet WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), folded AS (
  SELECT provincia,
         upper(strip_accents(regexp_replace(provincia, '^[\t-\r\x1c-\x20\x{85}\p{Z}]+|[\t-\r\x1c-\x20\x{85}\p{Z}]+$', '', 'g'))) AS fold
  FROM names WHERE provincia IS NOT NULL
)
SELECT fold, list_sort(list(DISTINCT provincia)) AS variants, count(*) AS messages
FROM folded GROUP BY fold HAVING count(DISTINCT provincia) >= 2
