-- Well-formed smart messages as documents with their sorted distinct top-level keys.
WITH t AS (SELECT part_no, msg_offset, TRY(decode(payload)) AS txt FROM topic_messages WHERE topic = 'smart')
SELECT part_no, msg_offset, txt AS doc, list_sort(list_distinct(json_keys(txt))) AS keys
FROM t WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
