WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, TRY_CAST(t AS INTEGER) AS amount
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
-- Running total and count of valid quantities per key, at the end of the stream.
SELECT msg_key, CAST(sum(amount) AS BIGINT) AS total, count(*) AS n FROM valid GROUP BY msg_key
