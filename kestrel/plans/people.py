"""Customer-table jobs: tags, orderings, slices, conformed schemas and the mean age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import composed, jvm_concat
from kestrel.operators.aggregate import exact_mean, group_rows
from kestrel.operators.layout import contiguous_slices, gather, modulo_slots
from kestrel.operators.ordering import global_positions
from kestrel.operators.records import distinct_records, valid_orders
from kestrel.session import work_folder
from kestrel.sources.store import materialise
from kestrel.sources.tables import read_table

# The declared user schema the customer table is conformed to: name, then age.
USER_COLUMNS = ("name", "age")


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people")


def people_tag_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty comma-separated tag, spaces and case kept, with its position."""
    people = _people(spark, data_dir).select("id", "tags")
    pieces = F.filter(F.split(F.col("tags"), ","), lambda t: t != "")
    return people.select("id", F.posexplode(pieces).alias("pos", "tag"))


def people_by_age_order(spark: SparkSession, data_dir: str, ascending: bool = True) -> DataFrame:
    """All customers with their position by age (null ages last either way), ties by id."""
    age = F.col("age").asc_nulls_last() if ascending else F.col("age").desc_nulls_last()
    people = _people(spark, data_dir).select("id", "age")
    return global_positions(people, [age, F.col("id").asc()], "pos").select("id", "age", "pos")


def people_slices(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Customers in id order cut into ``n`` contiguous slices of near-equal size."""
    return contiguous_slices(_people(spark, data_dir).select("id"), [F.col("id").asc()], n)


def partition_tags(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every customer id tagged with its slice number."""
    return people_slices(spark, data_dir, n).select("id", "slice")


def gather_partitions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each slice's ids as an ascending array and as one string joined without a separator."""
    return gather(people_slices(spark, data_dir, n), "slice", "id", "ids", "joined")


def partition_sizes(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Customers per slot when placed by ``id mod n``."""
    slots = modulo_slots(_people(spark, data_dir).select("id"), "id", n)
    return slots.groupBy("slot").agg(F.count(F.lit(1)).alias("n_rows"))


def people_as_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table conformed to ``name string, age bigint``."""
    return _people(spark, data_dir).select(
        F.col("name").cast("string").alias("name"), F.col("age").cast("bigint").alias("age"))


def people_name_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id kept as key, name mapped to ``name + '--'`` (a null name reads ``null``)."""
    return _people(spark, data_dir).select("id", jvm_concat("name", F.lit("--")).alias("name_tagged"))


def mean_age_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age from per-partition (exact sum, count) partials merged once."""
    return exact_mean(_people(spark, data_dir).select("age"), "age")


def person_name(name: F.Column) -> F.Column:
    """``name`` in lower case, in composed Unicode form and without surplus spaces.

    Only names beyond ASCII need composing, which runs in Python.
    """
    small = F.lower(name)
    foreign = composed(F.when(~small.rlike(r"^[\x00-\x7F]*\z"), small))
    return F.trim(F.regexp_replace(F.coalesce(foreign, small), " +", " "))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who are probably one person: their whole rows grouped by age and simplified name.

    Names are compared as :func:`person_name` gives them. Names are counted
    first, so that only rows of names that occur more than once are gathered.
    """
    people = _people(spark, data_dir)
    rows = people.where(F.col("name").isNotNull() & F.col("age").isNotNull())
    keyed = materialise(rows.select(F.struct(person_name(F.col("name")).alias("name_key"), "age").alias("person"), *people.columns),
                        work_folder(spark, "named_customers"))
    repeated = keyed.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("person")
    groups = group_rows(keyed.join(repeated, "person", "left_semi"), "person", "members", people.columns)
    return groups.select("person.name_key", "person.age", F.size("members").cast("bigint").alias("n"),
                         F.array_sort("members").alias("members"))


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with all ids of theirs, and the orders and requests of these ids together.

    Customers are one person as in :func:`duplicate_customers`; one without a name
    or age stands alone. Activity is added up per customer before it meets them.
    """
    orders = (valid_orders(read_table(spark, data_dir, "order_messages")).groupBy(F.col("msg_key").alias("customer"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("bigint")).alias("quantity"), F.max("kafka_ts").alias("ordered_at")))
    requests = (distinct_records(read_table(spark, data_dir, "access_log").where("user_id is not null").select("request_id", "user_id", "ts"), ["request_id"])
                .groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("requests"), F.max("ts").alias("asked_at")))
    known = F.col("name").isNotNull() & F.col("age").isNotNull()
    customers = _people(spark, data_dir).select("id", F.col("id").cast("string").alias("customer"), F.when(known, person_name(F.col("name"))).alias("name_key"),
                                                F.when(known, F.col("age")).alias("age_key"), F.when(~known, F.col("id")).alias("alone"))
    active = customers.join(orders, "customer", "left").join(requests, "id", "left")
    ids = F.array_sort("ids")
    return (active.groupBy("name_key", "age_key", "alone")
            .agg(F.collect_list("id").alias("ids"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "quantity", "requests")],
                 F.max(F.greatest("ordered_at", "asked_at")).alias("last_active"))
            .select(F.array_min("ids").alias("id"), F.slice(ids, F.lit(2), F.size("ids")).alias("merged_ids"),
                    "orders", "quantity", "requests", "last_active"))
