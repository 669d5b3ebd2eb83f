-- Messages and payload bytes per topic and one-minute arrival window.
SELECT topic, date_trunc('minute', arrival_time AT TIME ZONE 'UTC') AS window_start,
       count(*) AS messages, coalesce(sum(octet_length(payload)), 0) AS payload_bytes
FROM topic_messages GROUP BY topic, window_start
