-- Customers of one age and simplified name as one person, with the activity of all their ids.
WITH k AS (SELECT id, CASE WHEN name IS NULL OR age IS NULL THEN 'alone ' || id
                      ELSE 'person ' || age || ' ' || trim(regexp_replace(nfc_normalize(lower(name)), ' +', ' ', 'g'), ' ') END AS person FROM people),
r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, kafka_ts,
             regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM order_messages),
o AS (SELECT msg_key, count(*) AS n, sum(CAST(text AS INTEGER)) AS quantity, max(kafka_ts) AS last FROM r
      WHERE regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL GROUP BY msg_key),
a AS (SELECT user_id, count(*) AS n, max(ts) AS last FROM (SELECT DISTINCT request_id, user_id, ts FROM access_log) GROUP BY user_id)
SELECT min(id) AS id, list_sort(list(id))[2:] AS merged_ids, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS quantity, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS requests,
       max(greatest(o.last, a.last)) AS last_active
FROM k LEFT JOIN o ON o.msg_key = CAST(k.id AS VARCHAR) LEFT JOIN a ON a.user_id = k.id GROUP BY person
