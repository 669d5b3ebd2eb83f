-- Messages per topic carrying a key outside the schema, or lacking a schema key.
WITH t AS (
  SELECT topic, TRY(decode(payload)) AS txt FROM topic_messages WHERE topic IN ('smart', 'aemet')
), k AS (
  SELECT topic, list_distinct(json_keys(txt)) AS keys,
         CASE WHEN topic = 'smart' THEN ['sensor', 'usid', 'action', 'ts', 'x', 'y', 'z']
              ELSE ['indicativo', 'nombre', 'provincia', 'altitud', 'tmed', 'prec', 'dir', 'velmedia',
                    'racha', 'hrmedia', 'sol'] END AS schema_keys
  FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), d AS (
  SELECT topic, unnest(list_filter(keys, lambda x: NOT list_contains(schema_keys, x))) AS key_name, 'extra' AS kind FROM k
  UNION ALL
  SELECT topic, unnest(list_filter(schema_keys, lambda x: NOT list_contains(keys, x))) AS key_name, 'missing' AS kind FROM k
)
SELECT topic, key_name, kind, count(*) AS messages FROM d GROUP BY topic, key_name, kind
