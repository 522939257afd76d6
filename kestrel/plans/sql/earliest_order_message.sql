-- The earliest record by broker time, ties by partition and offset.
SELECT * FROM order_messages ORDER BY kafka_ts, kafka_partition, kafka_offset LIMIT 1
