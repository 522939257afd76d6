"""Stream jobs with state of their own, over made-up records delivered in several batches."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from kestrel.sources import manifest_sink
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.sources import kafka_stream, parquet_stream
from test_streaming import T0, word, write_file

HOUR = 3600


def words_stream(spark, folder):
    return parquet_stream(spark, folder, SCHEMAS["word_messages"], glob="*.parquet", max_files_per_trigger=1)


def deliver(folder, rows, cuts, types):
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)], strict=True)):
        write_file(folder, i, rows[a:b][::-1], types)


def test_manifest_sink_shows_nothing_of_a_failed_batch(spark, scratch):
    manifest_sink.register_manifest_sink(spark)
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.col("id").cast("string")).alias("v"))
    with pytest.raises(Exception, match="made up"):
        broken.write.format("manifest").mode("append").option("path", f"{scratch}/t").save()
    assert manifest_sink.read_committed(spark, f"{scratch}/t", "v string").count() == 0


def test_kafka_options(spark):
    class Reader:
        """Stands in for a stream reader, as no broker is at hand."""

        def __init__(self):
            self.options, self.readStream = {}, self

        def format(self, name):
            self.options["format"] = name
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
            return spark.createDataFrame([(b"k", "é".encode(), "t", 1, 5, T0, 0)], schema)

    reader = Reader()
    rows = kafka_stream(reader, "broker:9092", "orders", "earliest", 500, {"kafka.security.protocol": "SSL"}).collect()
    assert reader.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "orders", "startingOffsets": "earliest",
                              "maxOffsetsPerTrigger": 500, "kafka.security.protocol": "SSL"}
    assert [(r.topic, r.kafka_partition, r.kafka_offset, r.msg_key, r.value) for r in rows] == [("t", 1, 5, "k", "é")]
