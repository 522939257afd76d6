-- Word counts per device and minute of broker time.
WITH r AS (SELECT DISTINCT * FROM word_messages),
w AS (SELECT epoch_us(kafka_ts) // 60000000 * 60 AS s, msg_key, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS word FROM r)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end, msg_key, word, count(*) AS n FROM w GROUP BY s, msg_key, word
