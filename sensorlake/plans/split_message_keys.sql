-- Keys found in several partitions, the partition with most of their messages, and who sent the others.
WITH keyed AS (
  SELECT topic, msg_key, part_no, headers FROM keyed_messages WHERE msg_key IS NOT NULL
), places AS (
  SELECT topic, msg_key, part_no, count(*) AS n FROM keyed GROUP BY topic, msg_key, part_no
), keys AS (
  SELECT topic, msg_key, sum(n)::BIGINT AS messages, list_sort(list(part_no)) AS partitions,
         arg_max(part_no, (n, -part_no)) AS home_part_no, max(n) AS home
  FROM places GROUP BY topic, msg_key HAVING count(*) > 1
), astray AS (
  SELECT m.topic, m.msg_key, list_sort(list(DISTINCT h.value)) AS producers
  FROM keyed m JOIN keys k ON m.topic = k.topic AND m.msg_key = k.msg_key AND m.part_no <> k.home_part_no,
       LATERAL (SELECT unnest(m.headers) AS h)
  WHERE h.name = 'producer' AND h.value IS NOT NULL GROUP BY m.topic, m.msg_key
)
SELECT topic, msg_key, messages, partitions, home_part_no, messages - home AS stray_messages,
       coalesce(producers, []) AS stray_producers
FROM keys LEFT JOIN astray USING (topic, msg_key)
