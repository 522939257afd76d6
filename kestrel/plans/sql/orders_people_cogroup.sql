WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, kafka_ts, TRY_CAST(t AS INTEGER) AS amount
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL),
a AS (SELECT CAST(msg_key AS BIGINT) AS id, list_sort(list(amount)) AS amounts FROM valid
      WHERE regexp_full_match(msg_key, '0|[1-9][0-9]*') AND TRY_CAST(msg_key AS BIGINT) IS NOT NULL GROUP BY 1),
n AS (SELECT id, list(name) AS names FROM people GROUP BY id)
-- Amounts and names side by side for every id on either side.
SELECT coalesce(a.id, n.id) AS id, coalesce(a.amounts, CAST([] AS INT[])) AS amounts,
       coalesce(n.names, CAST([] AS VARCHAR[])) AS names
FROM a FULL OUTER JOIN n ON a.id = n.id
