"""The input tables of the data set, one Parquet file or folder per table.

Only the columns a job selects are read: Spark prunes the Parquet scan to the
projection and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The operational tables the jobs read, in the order reports list them.
INPUT_TABLES = (
    "access_log", "word_messages", "order_messages", "text_lines", "people",
    "user_records", "weight_rules", "blocklist", "order_counter",
)

# Declared schemas, used for streaming reads (a stream source needs one up front).
SCHEMAS = {
    "access_log": ("request_id bigint, ts timestamp, client_ip string, user_id bigint, host string, "
                   "method string, path string, status int, bytes_sent bigint, user_agent string"),
    "word_messages": ("topic string, kafka_partition int, kafka_offset bigint, msg_key string, "
                      "value string, event_ts timestamp, kafka_ts timestamp"),
    "order_messages": ("topic string, kafka_partition int, kafka_offset bigint, msg_key string, "
                       "value string, kafka_ts timestamp"),
    "text_lines": "file_name string, line_no int, line string",
    "people": "id bigint, name string, age int, tags string, created_at timestamp",
    "user_records": "file_name string, line_no int, line string",
    "weight_rules": "rule_key string, weight int",
    "blocklist": "blocked_word string, listed_at timestamp, note string",
    "order_counter": "id bigint, num bigint",
}

# The columns that identify one message record; copies share them.
RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
