WITH r AS (SELECT DISTINCT * FROM word_messages),
words AS (SELECT kafka_ts, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r),
k AS (SELECT unnest(range(0, 3)) AS k),
win AS (SELECT (epoch_us(kafka_ts) // 3000000 - k.k) * 3000000 AS s, epoch_us(kafka_ts) AS e, word FROM words, k)
-- Word counts per 9-second window sliding by 3 seconds, by broker time.
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp((s + 9000000) // 1000000) AS window_end, word, count(*) AS n
FROM win WHERE e < s + 9000000 GROUP BY s, word
