"""Order-message jobs over the whole topic, in batch.

A record is identified by ``(topic, kafka_partition, kafka_offset)``; redelivered
copies are identical. Its payload is valid when it is a 32-bit integer after
trimming (see ``kestrel.functions.payload``). Keyed totals aggregate partially
before the shuffle, so the customer who sends a tenth of all records adds one
row per task to it. Joins with customers aggregate first where the result is
per customer, and otherwise ship the customer table only behind a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.payload import is_canonical_bigint, parse_int32
from kestrel.functions.time import utc_hour
from kestrel.operators.aggregate import sum_by
from kestrel.operators.joins import (attach_constant, bounded_broadcast, full_cogroup, join_latest, sorted_lists,
                                    unique_key_lists)
from kestrel.operators.layout import colocate
from kestrel.operators.ordering import first_row, top_k
from kestrel.operators.records import rejected_orders, valid_orders
from kestrel.session import work_folder
from kestrel.sources.store import materialise
from kestrel.sources.tables import RECORD_KEY, read_table

KEY_COLS = list(RECORD_KEY)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def _valid(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return valid_orders(_orders(spark, data_dir).select(*KEY_COLS, "value", *cols)).drop("value")


def order_total_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total valid quantity and valid-record count per message key as stored."""
    return sum_by(_valid(spark, data_dir, "msg_key"), ["msg_key"], "amount", "total", "n")


def order_fold_by_key(spark: SparkSession, data_dir: str, zero: int = 0) -> DataFrame:
    """Per key, ``zero`` plus the sum of its valid quantities; the seed counts once per key."""
    return sum_by(_valid(spark, data_dir, "msg_key"), ["msg_key"], "amount", "folded", None, zero)


def order_grand_total(spark: SparkSession, data_dir: str, zero: int = 0) -> DataFrame:
    """One row: seed plus all valid quantities, distinct valid records, and all table rows.

    One shuffle: rows are grouped per record id with their copy count, then
    summed globally.
    """
    per_record = (_orders(spark, data_dir).select(*KEY_COLS, parse_int32("value").alias("amount"))
                  .groupBy(*KEY_COLS)
                  .agg(F.count(F.lit(1)).alias("copies"), F.first("amount").alias("amount")))
    return per_record.agg(
        (F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0).cast("bigint"))
         + F.lit(zero).cast("bigint")).alias("total"),
        F.count("amount").alias("n_valid"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"))


def double_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid record: the amount doubled (64-bit), its sign-keeping parity and half."""
    v = _valid(spark, data_dir)
    return v.select(*KEY_COLS, "amount",
                    (F.col("amount").cast("bigint") * 2).alias("doubled"),
                    (F.col("amount") % 2).cast("int").alias("parity"),
                    (F.col("amount").cast("double") / 2).alias("half"))


def small_order_filter(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Valid records whose amount is below ``limit``, negative amounts included."""
    v = _valid(spark, data_dir, "msg_key")
    return v.where(F.col("amount") < limit).select(*KEY_COLS, "msg_key", "amount")


def smallest_order_amounts(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` smallest valid amounts with their record ids, ties by record id."""
    ranked = top_k(_valid(spark, data_dir), ["amount", *KEY_COLS], k, "pos")
    return ranked.select("pos", "amount", *KEY_COLS)


def broadcast_tagged_amounts(spark: SparkSession, data_dir: str, tag: str = "test") -> DataFrame:
    """Each valid amount times ten with one shared tag on every row."""
    v = _valid(spark, data_dir)
    return attach_constant(v.select(*KEY_COLS, (F.col("amount").cast("bigint") * 10).alias("amount_x10")),
                           "tag", tag)


def _people_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers keyed by the exact decimal text of their id."""
    return (read_table(spark, data_dir, "people").select("id", "name")
            .withColumn("msg_key", F.col("id").cast("string")))


def orders_with_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose key is exactly a customer id, with the customer's name."""
    v = _valid(spark, data_dir, "msg_key")
    people = bounded_broadcast(_people_by_key(spark, data_dir))
    return v.join(people, "msg_key").select(*KEY_COLS, "id", "name", "amount")


def order_totals_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with orders: name, total valid quantity and record count.

    Totals are formed per key before the join, so the join sees one row per key.
    """
    totals = order_total_by_key(spark, data_dir)
    people = _people_by_key(spark, data_dir)
    return totals.join(people, "msg_key").select("id", "name", "total", "n")


def orders_people_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer id on either side: its valid amounts and its names, side by side.

    Customer ids are unique, so the name side needs no grouping; the amount
    side is grouped with repeated amounts pre-aggregated.
    """
    v = _valid(spark, data_dir, "msg_key").where(is_canonical_bigint("msg_key"))
    amounts = sorted_lists(v.select(F.col("msg_key").cast("bigint").alias("id"), "amount"),
                           "id", "amount", "amounts")
    names = unique_key_lists(read_table(spark, data_dir, "people"), "id", "name", "names")
    return full_cogroup(amounts, names, "id")


def order_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with an invalid payload, written to a quarantine table and read back."""
    rejects = rejected_orders(_orders(spark, data_dir))
    return materialise(rejects, work_folder(spark, "order_payload_rejects"))


def distinct_order_messages(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Distinct rows of the order table written as ``n`` partitions and read back.

    The distinct combines copies in every task before its shuffle, so even a
    record copied en masse crosses it once per task; the distinct rows are
    then hash-partitioned on the record id into exactly ``n`` partitions.
    """
    orders = _orders(spark, data_dir)
    out = orders.distinct().repartition(n, *KEY_COLS)
    path = work_folder(spark, "distinct_order_messages")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(orders.schema).parquet(path)


def materialise_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated distinct records stored durably; the reports are served from the stored
    copy (cached while they run, released after), and the stored copy is returned."""
    valid = _valid(spark, data_dir, "msg_key", "kafka_ts").select(
        *KEY_COLS, "msg_key", "amount", "kafka_ts")
    root = work_folder(spark, "valid_orders")
    stored = materialise(valid, f"{root}/records")
    valid_order_reports(stored, f"{root}/reports")
    return stored


def valid_order_reports(stored: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Several reports served from one stored copy of the validated records.

    The copy is cached while the reports are computed, each report is written
    below ``folder``, and the cache is released after.
    """
    stored.cache()
    try:
        reports = {
            "total_by_key": sum_by(stored, ["msg_key"], "amount", "total", "n"),
            "grand_total": stored.agg(
                F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0).cast("bigint")).alias("total"),
                F.count(F.lit(1)).alias("n_valid")),
        }
        return {name: materialise(df, f"{folder}/{name}") for name, df in reports.items()}
    finally:
        stored.unpersist()


def earliest_order_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record with the earliest broker time, ties by partition then offset."""
    return first_row(_orders(spark, data_dir), ["kafka_ts", "kafka_partition", "kafka_offset"])


def colocate_by_key(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Order records hash-partitioned on ``msg_key`` into ``n`` partitions, with each row's partition."""
    return colocate(_orders(spark, data_dir), n, "msg_key", "part")


def hourly_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour (UTC): valid quantity total, valid records and rejected records, each
    record once; a batch recount to reconcile the streamed running total against."""
    records = (_orders(spark, data_dir).select(*KEY_COLS, "value", "kafka_ts")
               .dropDuplicates(KEY_COLS).withColumn("amount", parse_int32("value")))
    return (records.groupBy(utc_hour("kafka_ts").alias("hour"))
            .agg(F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
                 F.count("amount").alias("n_valid"),
                 F.count(F.when(F.col("amount").isNull(), True)).alias("n_rejected")))


def orders_with_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid order record with the customer's latest request at or before it, if there is one.

    Of requests at the same time the greatest ``request_id`` counts. Copies of
    a request change nothing, so they are not removed first.
    """
    v = _valid(spark, data_dir, "msg_key", "kafka_ts").withColumn("at", F.unix_micros("kafka_ts"))
    requests = (read_table(spark, data_dir, "access_log").where(F.col("user_id").isNotNull())
                .select(F.col("user_id").cast("string").alias("msg_key"), F.unix_micros("ts").alias("at"),
                        "request_id", F.col("ts").alias("request_ts"), "path"))
    hour = 3_600_000_000
    return join_latest(v, requests, ["msg_key"], "at", hour, "request").select(
        *KEY_COLS, "msg_key", "amount", "kafka_ts", "request.request_id", "request.request_ts", "request.path")
