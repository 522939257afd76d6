WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, TRY_CAST(t AS INTEGER) AS amount
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
-- The two smallest valid amounts, ties by record id.
SELECT CAST(row_number() OVER (ORDER BY amount, topic, kafka_partition, kafka_offset) AS INT) AS pos,
       amount, topic, kafka_partition, kafka_offset FROM valid QUALIFY pos <= 2
