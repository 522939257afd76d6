-- Valid quantity total, valid and rejected records per UTC broker hour.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value, kafka_ts,
                  regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM order_messages),
a AS (SELECT kafka_ts, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS amount FROM r)
SELECT to_timestamp(CAST(floor(epoch(kafka_ts) / 3600) AS BIGINT) * 3600) AS hour, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total,
       count(amount) AS n_valid, count(*) - count(amount) AS n_rejected
FROM a GROUP BY to_timestamp(CAST(floor(epoch(kafka_ts) / 3600) AS BIGINT) * 3600)
