-- Messages arriving more than a minute behind an earlier message of their partition.
WITH p AS (
  SELECT topic, part_no, msg_offset, arrival_time,
         max(arrival_time) OVER (PARTITION BY topic, part_no ORDER BY msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM topic_messages
)
SELECT topic, part_no, msg_offset, arrival_time AT TIME ZONE 'UTC' AS arrival_time,
       epoch_us(prior) - epoch_us(arrival_time) AS behind_us
FROM p WHERE prior IS NOT NULL AND epoch_us(prior) - epoch_us(arrival_time) > 60000000
