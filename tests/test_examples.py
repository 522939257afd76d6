"""Small worked examples of the operators, with their expected results."""

from pyspark.sql import functions as F

from kestrel.functions.text import jvm_concat
from kestrel.operators.aggregate import count_by, grand_total
from kestrel.operators.joins import attach_constant
from kestrel.operators.layout import gather, rebalance
from kestrel.operators.ordering import first_row, top_k
from kestrel.sources.collections import from_rows, integer_range


def values(df, col="value"):
    return [r[col] for r in df.collect()]


def test_map_doubles(spark):
    assert sorted(values(integer_range(spark, 1, 3).select((F.col("value") * 2).alias("value")))) == [2, 4, 6]


def test_group_by_parity(spark):
    df = integer_range(spark, 1, 9).withColumn("parity", F.col("value") % 2)
    got = {r.parity: r.values for r in gather(df, "parity", "value", "values").collect()}
    assert got == {0: [2, 4, 6, 8], 1: [1, 3, 5, 7, 9]}


def test_filter_then_group(spark):
    df = integer_range(spark, 1, 11).where(F.col("value") < 10).withColumn("parity", F.col("value") % 2)
    got = {r.parity: r.values for r in gather(df, "parity", "value", "values").collect()}
    assert got == {0: [2, 4, 6, 8], 1: [1, 3, 5, 7, 9]}


def test_distinct_with_repeats_into_one_partition(spark):
    df = from_rows(spark, [(v,) for v in [1, 2, 2, 3, 3, 3, None, None]], "value int", partitions=3)
    out = df.distinct().coalesce(1)
    assert out.rdd.getNumPartitions() == 1 and sorted(values(out), key=str) == sorted([1, 2, 3, None], key=str)


def test_rebalance_and_compaction_counts(spark):
    one = integer_range(spark, 1, 16, 1)
    assert rebalance(one, 2).rdd.getNumPartitions() == 2
    assert one.coalesce(3).rdd.getNumPartitions() == 1
    assert sorted(values(rebalance(one, 2))) == list(range(1, 17))


def test_map_values_keeps_keys(spark):
    df = from_rows(spark, [(3, "c"), (1, "a"), (2, "b"), (4, None)], "k int, v string")
    got = {r.k: r.v for r in df.select("k", jvm_concat("v", F.lit("--")).alias("v")).collect()}
    assert got == {1: "a--", 2: "b--", 3: "c--", 4: "null--"}


def test_shared_value_on_every_row(spark):
    df = attach_constant(integer_range(spark, 1, 9).select((F.col("value") * 10).alias("value")), "tag", "test")
    assert sorted((r.value, r.tag) for r in df.collect()) == [(10 * i, "test") for i in range(1, 10)]


def test_actions_as_queries(spark):
    df = from_rows(spark, [(2,), (3,), (1,), (2,)], "value int", partitions=2)
    assert count_by(df.withColumn("k", F.lit(1)), ["k"]).first().n == 4
    assert grand_total(df, "value").first().total == 8
    assert first_row(df, ["value"]).first().value == 1
    assert [r.value for r in top_k(df, ["value"], 2).orderBy("rank").collect()] == [1, 2]
    assert grand_total(df.where("value > 5"), "value").first().total == 0
