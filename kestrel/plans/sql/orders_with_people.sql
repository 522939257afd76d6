WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, TRY_CAST(t AS INTEGER) AS amount
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
-- Valid records whose key is exactly a customer id, with the name.
SELECT v.topic, v.kafka_partition, v.kafka_offset, p.id, p.name, v.amount
FROM valid v JOIN people p ON v.msg_key = CAST(p.id AS VARCHAR)
