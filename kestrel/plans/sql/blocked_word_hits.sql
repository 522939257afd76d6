-- Occurrences and records each blocklist word blocks, by its earliest listing.
WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value, kafka_ts FROM word_messages),
w AS (SELECT topic, kafka_partition, kafka_offset, kafka_ts,
             unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r),
b AS (SELECT blocked_word, min(listed_at) AS first_listed FROM blocklist GROUP BY blocked_word)
SELECT b.blocked_word, count(*) AS occurrences,
       count(DISTINCT (w.topic, w.kafka_partition, w.kafka_offset)) AS records
FROM w JOIN b ON w.word = b.blocked_word AND b.first_listed <= w.kafka_ts
GROUP BY b.blocked_word
