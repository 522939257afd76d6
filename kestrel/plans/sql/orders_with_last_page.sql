-- Each valid order record with the customer's latest request at or before it.
WITH trimmed AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, kafka_ts,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM order_messages),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, msg_key, TRY_CAST(t AS INTEGER) AS amount, kafka_ts
  FROM trimmed
  WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL),
r AS (SELECT CAST(user_id AS VARCHAR) AS user_key, ts AS request_ts, max(request_id) AS last_id, arg_max(path, request_id) AS path
      FROM access_log WHERE user_id IS NOT NULL GROUP BY user_id, ts)
SELECT topic, kafka_partition, kafka_offset, msg_key, amount, kafka_ts, last_id AS request_id, request_ts, path
FROM valid ASOF LEFT JOIN r ON valid.msg_key = r.user_key AND valid.kafka_ts >= r.request_ts
