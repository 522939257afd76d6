WITH r AS (SELECT DISTINCT * FROM word_messages),
occ AS (SELECT topic, kafka_partition, kafka_offset, event_ts, kafka_ts, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM r),
words AS (SELECT topic, kafka_partition, kafka_offset, event_ts, kafka_ts,
                 CAST(generate_subscripts(ws, 1) - 1 AS INT) AS pos, unnest(ws) AS word FROM occ)
-- One row per word occurrence of each distinct record, paired with 1.
SELECT topic, kafka_partition, kafka_offset, pos, word, 1 AS one FROM words
