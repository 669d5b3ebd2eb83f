-- Every smart and aemet message relayed to the same-named topic, payload untouched.
SELECT topic, part_no AS source_part_no, msg_offset AS source_offset, payload
FROM topic_messages WHERE topic IN ('smart', 'aemet')
