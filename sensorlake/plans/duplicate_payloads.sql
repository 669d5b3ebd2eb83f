-- Byte-identical payloads delivered at more than one offset of a topic.
SELECT topic, payload, count(*) AS copies, count(DISTINCT part_no) AS partitions,
       min(arrival_time) AT TIME ZONE 'UTC' AS first_arrival, max(arrival_time) AT TIME ZONE 'UTC' AS last_arrival
FROM topic_messages GROUP BY topic, payload HAVING count(*) > 1
