"""Stream sources: Kafka topics, and folders of Parquet files for replay and tests.

Every job takes a streaming DataFrame with the message columns
``topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts`` (plus
``event_ts`` for word messages), so the same job runs on a Kafka topic or on
files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import SCHEMAS, table_path


def parquet_stream(spark: SparkSession, path: str, schema: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None, recursive: bool = False,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that appear under ``path``.

    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` bounds the files per
    micro-batch (a file is never cut); the offsets
    processed are kept in the query's checkpoint, so a restart reads only new
    files.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of Parquet files; raises when there is nothing to stream."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        raise FileNotFoundError(f"no table to stream at {path}")
    if not store.getFileStatus(where).isDirectory():
        return False
    files = store.listFiles(where, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    raise FileNotFoundError(f"the table folder {path} holds no Parquet file")


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``table`` of a data folder (``<table>.parquet``) as message records.

    A table may be one file or a folder of part files. A missing or empty table
    is an error, so that no job mistakes it for a quiet stream.
    """
    path = table_path(data_dir, table)
    if _is_folder(spark, path):
        return parquet_stream(spark, path, SCHEMAS[table], max_files_per_trigger=max_files_per_trigger, recursive=True,
                              max_bytes_per_trigger=max_bytes_per_trigger)
    return parquet_stream(spark, data_dir, SCHEMAS[table], glob=f"{table}.parquet",
                          max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)


def from_kafka(records: DataFrame, event_ts: Column | None = None, value: Column | None = None) -> DataFrame:
    """Rename and decode the Kafka source columns to the message columns the jobs use.

    ``event_ts`` is an expression over the source columns for the time at which
    the message was produced; the event-time jobs need it. ``value`` is one for
    the text of the message, where that is only a part of the payload.
    """
    produced = [] if event_ts is None else [event_ts.cast("timestamp").alias("event_ts")]
    return records.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        (F.col("value") if value is None else value).cast("string").alias("value"), *produced,
        F.col("timestamp").alias("kafka_ts"))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None, event_ts: Column | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Spark Kafka connector on the classpath).

    ``max_offsets_per_trigger`` caps a micro-batch; offsets are tracked in the
    query checkpoint, not by a consumer group.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_kafka(reader.load(), event_ts)
