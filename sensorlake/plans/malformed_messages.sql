-- Motion and weather messages whose payload is not exactly one JSON object.
WITH t AS (
  SELECT topic, part_no, msg_offset, payload, TRY(decode(payload)) AS txt
  FROM topic_messages WHERE topic IN ('smart', 'aemet')
)
SELECT topic, part_no, msg_offset, payload FROM t
WHERE CASE WHEN txt IS NULL OR NOT json_valid(txt) THEN true ELSE json_type(txt) <> 'OBJECT' END
