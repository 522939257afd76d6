-- A device is silent for more than half an hour between two sessions; a session ends half an hour after its last record.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, kafka_ts FROM word_messages),
b AS (SELECT *, CASE WHEN kafka_ts <= lag(kafka_ts) OVER t + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM r WHERE msg_key IS NOT NULL WINDOW t AS (PARTITION BY msg_key ORDER BY kafka_ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY msg_key ORDER BY kafka_ts) AS session FROM b)
SELECT msg_key, min(kafka_ts) AS session_start, max(kafka_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS records
FROM n GROUP BY msg_key, session
HAVING max(kafka_ts) + INTERVAL 30 MINUTE <= (SELECT max(kafka_ts) FROM r) - INTERVAL 1 DAY
