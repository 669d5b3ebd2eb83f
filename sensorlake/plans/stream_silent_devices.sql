-- Pauses of more than a minute between neighbouring messages of one device, and those that still last.
WITH taken AS (
  SELECT msg_key, arrival_time FROM keyed_messages WHERE topic = 'smart'
), steps AS (
  SELECT msg_key, arrival_time AS silent_from,
         lead(arrival_time) OVER (PARTITION BY msg_key ORDER BY arrival_time) AS silent_until
  FROM taken WHERE msg_key IS NOT NULL
)
SELECT msg_key, silent_from, silent_until FROM steps
WHERE coalesce(silent_until, (SELECT max(arrival_time) FROM taken)) > silent_from + INTERVAL 60 SECOND
