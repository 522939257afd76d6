WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, TRY_CAST(t AS INTEGER) AS amount
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
-- Doubled, sign-keeping parity and half of each valid amount.
SELECT topic, kafka_partition, kafka_offset, amount, CAST(amount AS BIGINT) * 2 AS doubled,
       CAST(amount % 2 AS INT) AS parity, CAST(amount AS DOUBLE) / 2 AS half FROM valid
