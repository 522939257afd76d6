-- The first valid order of the customer from the checkout up to half an hour later.
WITH c AS (SELECT DISTINCT request_id, user_id, ts FROM access_log WHERE user_id IS NOT NULL AND split_part(path, '?', 1) = '/checkout'),
r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, kafka_ts,
             regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM order_messages),
o AS (SELECT *, TRY_CAST(text AS INTEGER) AS amount FROM r WHERE regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL),
m AS (SELECT c.request_id, c.user_id, c.ts, o.topic, o.kafka_partition, o.kafka_offset, o.kafka_ts, o.amount,
             row_number() OVER (PARTITION BY c.request_id ORDER BY o.kafka_ts, o.topic, o.kafka_partition, o.kafka_offset) AS place
      FROM c LEFT JOIN o ON o.msg_key = CAST(c.user_id AS VARCHAR) AND o.kafka_ts BETWEEN c.ts AND c.ts + INTERVAL 30 MINUTE)
SELECT request_id, user_id, ts, topic, kafka_partition, kafka_offset, kafka_ts, amount FROM m WHERE place = 1
