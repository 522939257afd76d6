-- Distinct records whose payload is not a valid 32-bit integer.
WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages)
SELECT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts FROM trimmed
WHERE value IS NULL OR NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS INTEGER) IS NULL
