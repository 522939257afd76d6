WITH r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, value FROM word_messages),
w AS (SELECT topic, kafka_partition, kafka_offset, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r),
s AS (SELECT r.topic, r.kafka_partition, r.kafka_offset, r.msg_key,
             CAST(coalesce(sum(wr.weight), 0) AS BIGINT) AS score, CAST(count(w.word) AS INT) AS n_words
      FROM r LEFT JOIN w ON r.topic = w.topic AND r.kafka_partition = w.kafka_partition AND r.kafka_offset = w.kafka_offset
      LEFT JOIN weight_rules wr ON wr.rule_key = w.word
      GROUP BY r.topic, r.kafka_partition, r.kafka_offset, r.msg_key)
-- Rule score and word count of every distinct record.
SELECT * FROM s
