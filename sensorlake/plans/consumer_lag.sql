-- Committed position, log end and waiting messages per consumer, topic and partition.
WITH pairs AS (SELECT DISTINCT consumer, topic FROM consumer_offsets),
parts AS (SELECT topic, part_no, max(msg_offset) + 1 AS log_end_offset FROM topic_messages GROUP BY topic, part_no),
latest AS (
  SELECT consumer, topic, part_no, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM consumer_offsets GROUP BY consumer, topic, part_no
)
SELECT p.consumer, p.topic, t.part_no, l.next_offset, t.log_end_offset,
       (SELECT count(*) FROM topic_messages m
        WHERE m.topic = p.topic AND m.part_no = t.part_no
          AND (l.next_offset IS NULL OR m.msg_offset >= l.next_offset)) AS pending
FROM pairs p JOIN parts t ON p.topic = t.topic
LEFT JOIN latest l ON l.consumer = p.consumer AND l.topic = p.topic AND l.part_no = t.part_no
