-- Distinct records, word occurrences, first and last broker time per sending device.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts FROM word_messages)
SELECT msg_key, count(*) AS records,
       CAST(sum(coalesce(len(list_filter(string_split(value, ' '), lambda x: x <> '')), 0)) AS BIGINT) AS words,
       min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM r GROUP BY msg_key
