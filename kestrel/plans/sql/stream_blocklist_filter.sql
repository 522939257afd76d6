WITH r AS (SELECT DISTINCT * FROM word_messages),
occ AS (SELECT topic, kafka_partition, kafka_offset, event_ts, kafka_ts, list_filter(string_split(value, ' '), lambda x: x <> '') AS ws FROM r),
words AS (SELECT topic, kafka_partition, kafka_offset, event_ts, kafka_ts,
                 CAST(generate_subscripts(ws, 1) - 1 AS INT) AS pos, unnest(ws) AS word FROM occ)
-- Occurrences not blocked by an entry listed at or before the record's broker time.
SELECT topic, kafka_partition, kafka_offset, pos, word FROM words w
WHERE NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.blocked_word = w.word AND b.listed_at <= w.kafka_ts)
