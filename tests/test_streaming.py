"""Stream jobs over inputs cut into several files: results equal the batch results however
the input is cut, and stops, restarts and replayed batches change nothing."""

import datetime as dt
import os
import sqlite3

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from kestrel.sources.tables import SCHEMAS
from kestrel.streaming.counter import CounterStore, MissingCounterRow
from kestrel.streaming.sources import parquet_stream

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

ORDER_TYPES = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                         ("msg_key", pa.string()), ("value", pa.string()), ("kafka_ts", pa.timestamp("us", "UTC"))])
WORD_TYPES = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                        ("msg_key", pa.string()), ("value", pa.string()), ("event_ts", pa.timestamp("us", "UTC")),
                        ("kafka_ts", pa.timestamp("us", "UTC"))])


def write_file(folder, index, rows, schema):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, f"batch-{index:03d}.parquet"))


def order(offset, value, key="7", seconds=0):
    return {"topic": "orders", "kafka_partition": 0, "kafka_offset": offset, "msg_key": key, "value": value,
            "kafka_ts": T0 + dt.timedelta(seconds=seconds)}


def word(offset, value, seconds, key="dev-1", event_delay=0.0, partition=0):
    ts = T0 + dt.timedelta(seconds=seconds)
    return {"topic": "words", "kafka_partition": partition, "kafka_offset": offset, "msg_key": key, "value": value,
            "event_ts": ts - dt.timedelta(seconds=event_delay), "kafka_ts": ts}


def sqlite_store(folder, rows=((3, 0),)):
    db = os.path.join(folder, "counter.db")
    store = CounterStore(lambda: sqlite3.connect(db))
    store.create(list(rows))
    return store


def orders_stream(spark, folder):
    return parquet_stream(spark, folder, SCHEMAS["order_messages"], glob="*.parquet", max_files_per_trigger=1)


def test_counter_store_skips_applied_batch(scratch):
    store = sqlite_store(scratch)
    assert store.apply("s", 0, 5, 3) is True
    assert store.apply("s", 0, 5, 3) is False
    assert store.rows() == [(3, 5)]
    with pytest.raises(MissingCounterRow):
        store.apply("s", 1, 1, 9)
    assert store.applied_batches("s") == [0]


# Made-up word messages cut into three files, with a redelivered record and odd spacing.
WORD_FILES = [
    [word(0, "a b", 0.5), word(1, "a  a ", 1.0), word(2, None, 1.5)],
    [word(3, "b c", 4.2), word(0, "a b", 0.5), word(4, "", 7.0)],
    [word(5, "c a", 10.0), word(6, "Pe pe,", 20.0, event_delay=3600)],
]


def word_source(scratch, files=WORD_FILES):
    src = os.path.join(scratch, "words")
    for i, rows in enumerate(files):
        write_file(src, i, rows, WORD_TYPES)
    return src


def words_stream(spark, src):
    return parquet_stream(spark, src, SCHEMAS["word_messages"], glob="*.parquet", max_files_per_trigger=1)


def distinct_words(files=WORD_FILES):
    seen = {}
    for rows in files:
        for r in rows:
            seen[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = r
    return [(r, w) for r in seen.values() for w in (r["value"] or "").split(" ") if w]


def window_starts(ts, length, slide):
    e = int(ts.timestamp() * 1_000_000)
    first = (e // slide) * slide
    candidates = [first - k * slide for k in range(-(-length // slide))]
    return [s for s in candidates if s <= e < s + length]


def test_kafka_records_decode_to_message_columns(spark):
    from kestrel.streaming.sources import from_kafka
    # Made-up records shaped like the Kafka source's rows.
    records = spark.createDataFrame(
        [(b"7", b" 12 ", "orders", 3, 42, T0, 0), (None, None, "orders", 3, 43, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = from_kafka(records).collect()
    assert from_kafka(records).columns == ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "kafka_ts"]
    assert [(r.msg_key, r.value, r.kafka_offset) for r in got] == [("7", " 12 ", 42), (None, None, 43)]


def test_counter_store_zero_delta_batch(scratch):
    store = sqlite_store(scratch)
    assert store.apply("s", 0, 0, 3) is True
    assert store.rows() == [(3, 0)] and store.applied_batches("s") == [0]
