import os
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from kestrel.operators.aggregate import exact_mean, grand_total, sum_by, word_count
from kestrel.operators.joins import cartesian, cogroup_lists, inner_join, join_latest, lookup_with_default
from kestrel.operators.layout import (colocate, compact_write, contiguous_slices, gather, modulo_slots,
                                      rebalance, rows_per_partition)
from kestrel.operators.ordering import first_row, global_positions, running_sum, top_k
from kestrel.operators.setops import bag_difference, distinct_intersection, union_all


def test_word_count_example(spark):
    lines = spark.createDataFrame([("hello world",), ("hello spark",)], "line string")
    assert {(r.word, r.n) for r in word_count(lines).collect()} == {("hello", 2), ("world", 1), ("spark", 1)}


def test_global_positions_match_a_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1, 2, 3, 50])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, age int").repartition(5)
    for ascending in (True, False):
        age = F.col("age").asc_nulls_last() if ascending else F.col("age").desc_nulls_last()
        got = {r.id: r.pos for r in global_positions(df, [age, "id"]).collect()}
        key = (lambda r: (r[1] is None, r[1] if ascending else -(r[1] or 0), r[0]))
        expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
        assert got == expected


def test_running_sum_per_group_spans_ranges(spark):
    rnd = random.Random(3)
    # One group holds most rows, so it is cut across several ranges.
    rows = [("big" if rnd.random() < 0.8 else f"f{rnd.randint(0, 5)}", i, rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, n int, v long")
    for inclusive in (False, True):
        got = {(r.g, r.n): r.running for r in running_sum(df, "v", ["n"], ["g"], "running",
                                                              inclusive=inclusive, n_ranges=6).collect()}
        expected, acc = {}, {}
        for g, n, v in sorted(rows, key=lambda r: (r[0], r[1])):
            acc[g] = acc.get(g, 0) + v
            expected[(g, n)] = acc[g] if inclusive else acc[g] - v
        assert got == expected


def test_top_k_and_first_row(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 2, 1]], "v int")
    assert [(r.rank, r.v) for r in top_k(df, ["v"], 2).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert first_row(df, ["v"]).collect() == [Row(v=1)]
    assert first_row(df.where("v > 9"), ["v"]).collect() == []
    assert top_k(df, ["v"], 10).count() == 4


def test_bag_difference_keeps_left_repeats_and_matches_null(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in bag_difference(left, right).collect()) == [1, 1]


def test_intersection_and_union(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,), ("y",)], "v string")
    b = spark.createDataFrame([("x",), (None,)], "v string")
    assert sorted(distinct_intersection(a, b).collect(), key=str) == [Row(v="x"), Row(v=None)] or \
        {r.v for r in distinct_intersection(a, b).collect()} == {"x", None}
    assert distinct_intersection(a, b).count() == 2
    assert union_all(a, b).count() == 6


def test_cogroup_lists(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(k, 99) for k in range(1, 5)], "k int, w int")
    got = {r.k: (r.vs, r.ws) for r in cogroup_lists(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert got == {1: (["a"], [99]), 2: (["b"], [99]), 3: (["c"], [99]), 4: ([], [99])}


def test_cogroup_keeps_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, 5), (1, 5), (1, 2), (2, None)], "k int, v int")
    right = spark.createDataFrame([(1, None), (3, "z")], "k int, w string")
    got = {r.k: (r.vs, r.ws) for r in cogroup_lists(left, right, "k", "v", "w", "vs", "ws").collect()}
    assert got == {1: ([2, 5, 5], [None]), 2: ([None], []), 3: ([], ["z"])}


def test_inner_join_drops_unmatched(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    right = spark.createDataFrame([(k, 99) for k in range(1, 5)], "k int, w int")
    assert sorted(tuple(r) for r in inner_join(left, right, "k").collect()) == [(1, "a", 99), (2, "b", 99), (3, "c", 99)]


def test_lookup_with_default(spark):
    rules = spark.createDataFrame([("hero", 1), ("king", 2)], "key string, weight int")
    words = spark.createDataFrame([("hero",), ("king",), ("nobody",), (None,)], "w string")
    got = {r.w: r.weight for r in lookup_with_default(words, rules, "w", "key", "weight").collect()}
    assert got == {"hero": 1, "king": 2, "nobody": 0, None: 0}


def test_cartesian_row_count(spark):
    a = spark.range(7)
    b = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    assert cartesian(a, b).count() == 21


def test_sums_and_seed_once_per_key(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("b", 1)], "k string, v int").repartition(3)
    got = {r.k: (r.total, r.n) for r in sum_by(df, ["k"], "v", zero=10).collect()}
    assert got == {"a": (11, 1), "b": (12, 2)}
    assert grand_total(df.where("v > 5"), "v", zero=4).first().total == 4


def test_exact_mean_independent_of_partitioning(spark):
    big = 9223372036854775807
    rows = [(big,), (big,), (-1,), (None,)]
    expected = (2 * big - 1) / 3
    for n in (1, 4):
        df = spark.createDataFrame(rows, "age long").repartition(n)
        got = exact_mean(df, "age").first()
        assert got.n == 3 and abs(got.avg_age - expected) <= abs(expected) * 1e-15
    empty = exact_mean(spark.createDataFrame([(None,)], "age long"), "age").first()
    assert empty.avg_age is None and empty.n == 0


def test_contiguous_slices_example(spark):
    df = spark.range(1, 21).toDF("id").repartition(3)
    got = {r.id: r.slice for r in contiguous_slices(df, ["id"], 4).collect()}
    assert got == {i: (i - 1) // 5 for i in range(1, 21)}
    gathered = {r.slice: (r.ids, r.joined) for r in gather(contiguous_slices(df, ["id"], 4), "slice", "id", "ids", "joined").collect()}
    assert gathered[0] == ([1, 2, 3, 4, 5], "12345")


def test_modulo_slots_non_negative(spark):
    df = spark.createDataFrame([(-3,), (5,), (8,)], "id long")
    assert [r.slot for r in modulo_slots(df, "id", 4).orderBy("id").collect()] == [1, 1, 0]


def test_rebalance_exact_partitions_with_hot_key(spark):
    rows = [("hot",)] * 900 + [(f"k{i}",) for i in range(100)]
    df = spark.createDataFrame(rows, "k string").coalesce(1)
    out = rebalance(df, 4)
    assert out.rdd.getNumPartitions() == 4
    sizes = [r.n_rows for r in rows_per_partition(out).collect()]
    assert len(sizes) == 4 and max(sizes) <= 1.02 * sum(sizes) / 4
    assert sorted(r.k for r in out.collect()) == sorted(r[0] for r in rows)


def test_colocate_keeps_keys_together(spark):
    rows = [(k, i) for i in range(50) for k in ("a", "b", None, "c")]
    out = colocate(spark.createDataFrame(rows, "k string, i int"), 3, "k")
    parts = {}
    for r in out.collect():
        parts.setdefault(r.k, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values()) and out.count() == len(rows)


def test_compact_write_file_count(spark, scratch):
    df = spark.range(0, 1000, 1, 6)
    path = compact_write(df, os.path.join(scratch, "out"), 4)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert 1 <= len(files) <= 4
    assert spark.read.parquet(path).count() == 1000
    few = compact_write(spark.range(0, 10, 1, 2), os.path.join(scratch, "few"), 8)
    assert len([f for f in os.listdir(few) if f.startswith("part-")]) <= 2


def test_group_rows_keeps_key_inside(spark):
    from kestrel.operators.aggregate import group_rows
    df = spark.createDataFrame([(1, "aa"), (2, "bb"), (1, "cc")], "k int, v string")
    got = {r.k: sorted((x.k, x.v) for x in r.rows) for r in group_rows(df, "k").collect()}
    assert got == {1: [(1, "aa"), (1, "cc")], 2: [(2, "bb")]}


def test_integer_range_partitions(spark):
    from kestrel.sources.collections import integer_range
    df = integer_range(spark, 1, 20, 4)
    got = {r.value: r.part for r in rows_per_partition_tagged(df)}
    assert got == {v: (v - 1) // 5 for v in range(1, 21)}


def rows_per_partition_tagged(df):
    from kestrel.operators.layout import partition_index
    return partition_index(df, "part").collect()


def test_approx_distinct_bound(spark):
    from kestrel.operators.aggregate import approx_distinct
    df = spark.range(0, 200000).selectExpr("id % 150000 AS v")
    est = df.agg(approx_distinct("v").alias("e")).first().e
    assert abs(est - 150000) <= 0.02 * 150000
    assert spark.range(0).agg(approx_distinct("id").alias("e")).first().e == 0


def test_gather_partition_rows(spark):
    from kestrel.operators.layout import gather_partition_rows
    df = spark.range(1, 4, 1, 1).toDF("v")
    got = [(r.part, r.rows) for r in gather_partition_rows(df, "v").collect()]
    assert got == [(0, [1, 2, 3])]
    joined = gather_partition_rows(df, "v").select(F.array_join(F.transform("rows", lambda x: x.cast("string")), "").alias("j"))
    assert joined.first().j == "123"


def test_valid_order_reports_from_stored_copy(spark, scratch):
    from kestrel.plans.orders import valid_order_reports
    stored = spark.createDataFrame([("a", 1), ("a", 2), (None, 5)], "msg_key string, amount int")
    reports = valid_order_reports(stored, os.path.join(scratch, "reports"))
    assert {r.msg_key: (r.total, r.n) for r in reports["total_by_key"].collect()} == {"a": (3, 2), None: (5, 1)}
    assert tuple(reports["grand_total"].first()) == (8, 3)
    assert not stored.is_cached


def test_broadcast_only_below_measured_size(spark):
    from kestrel.operators.joins import bounded_broadcast, measured_bytes
    df = spark.createDataFrame([(1, "abcd"), (2, None)], "k bigint, s string")
    assert measured_bytes(df) == 8 + 4 + 8 + 0
    small = bounded_broadcast(df, 100)
    big = bounded_broadcast(df, 10)
    probe = spark.range(5).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in probe.join(small, "k")._jdf.queryExecution().executedPlan().toString() or \
        "Broadcast" in probe.join(small, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in big._jdf.queryExecution().logical().toString().lower()


def test_join_latest_equals_plain_search(spark):
    left = [("a", 5), ("a", 10), ("a", 99), ("b", 0), (None, 7), ("c", 50), ("a", -3)]
    right = [("a", 5, 1), ("a", 5, 2), ("a", 9, 3), ("b", 1, 4), (None, 1, 5), ("a", -8, 6), ("c", 1, 7)]
    found = join_latest(spark.createDataFrame(left, "k string, at bigint"),
                        spark.createDataFrame(right, "k string, at bigint, v int"), ["k"], "at", 4, "latest")
    got = {(r.k, r.at): r.latest and tuple(r.latest) for r in found.collect()}
    assert got == {(k, at): max(((t, v) for key, t, v in right if key is not None and key == k and t <= at), default=None)
                   for k, at in left}
