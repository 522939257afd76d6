WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, TRY_CAST(t AS INTEGER) AS amount
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
-- Seed 0 plus all valid quantities, distinct valid records and all rows.
SELECT CAST(0 + coalesce(sum(amount), 0) AS BIGINT) AS total, count(*) AS n_valid,
       (SELECT count(*) FROM order_messages) AS n_rows FROM valid
