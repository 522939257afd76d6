"""Cases at the edges of the sources, streams and aggregates."""

import sqlite3
from collections import Counter

import pytest
from pyspark.sql import functions as F
from kestrel.functions.sql_functions import register_avg_age
from kestrel.functions.text import words
from kestrel.operators.aggregate import exact_mean
from kestrel.plans import access_log, rules
from kestrel.plans import words as plan_words
from kestrel.sources.tables import SCHEMAS, read_table
from kestrel.sources.text import read_lines_with_offsets
from kestrel.streaming.sources import table_stream


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """Message tables written as folders of three part files."""
    target = tmp_path_factory.mktemp("folders")
    for table in ("word_messages", "order_messages", "blocklist"):
        (spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3)
         .write.parquet(f"{target}/{table}.parquet"))
    return str(target)


def test_streaming_nothing_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, str(tmp_path), "word_messages")
    (tmp_path / "word_messages.parquet").mkdir()
    with pytest.raises(FileNotFoundError):
        table_stream(spark, str(tmp_path), "word_messages")


def test_mean_has_full_double_precision(spark):
    assert exact_mean(spark.createDataFrame([(3,), (3,), (4,)], "age long"), "age").first().avg_age == 10 / 3


def test_sql_mean_merges_partial_sums_and_keeps_large_values_beside_nulls(spark):
    register_avg_age(spark)
    spark.createDataFrame([(9223372036854775807,), (None,)], "age long").createOrReplaceTempView("large_ages")
    mean = spark.sql("SELECT avgAge(age) AS a, avg(age) AS b FROM large_ages")
    assert mean.first().a == mean.first().b == 9223372036854775807.0
    plan = mean._jdf.queryExecution().toString()
    assert "partial_avg" in plan and "Python" not in plan


def test_scores_with_a_large_rule_table(spark):
    schema = SCHEMAS["word_messages"]
    row = ("words", 0, 1, "k", "w1 w2 w1 none", None, None)
    messages = spark.createDataFrame([row, ("words", 0, 2, "k", " ", None, None), ("words", 0, 3, "k", None, None, None)], schema)
    weights = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("rule_key"), F.col("id").cast("int").alias("weight"))
    got = {r.kafka_offset: (r.score, r.n_words) for r in rules.score_messages(messages, weights).collect()}
    assert got == {1: (4, 4), 2: (0, 0), 3: (0, 0)}


def test_offsets_of_several_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\n")
    (tmp_path / "b.txt").write_bytes("é\nthree".encode())
    got = {(r.file_name.rsplit("/", 1)[1], r.byte_offset, r.line) for r in read_lines_with_offsets(spark, str(tmp_path)).collect()}
    assert got == {("a.txt", 0, "one\r"), ("a.txt", 5, ""), ("a.txt", 6, "two"), ("b.txt", 0, "é"), ("b.txt", 3, "three")}


def test_a_trailing_carriage_return_is_a_word(spark):
    row = spark.createDataFrame([("a \r",)], "t string").select(words("t", drop_empty=False).alias("w")).first()
    assert row.w == ["a", "\r"]


def test_frequent_phrases_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exact = Counter()
    for r in read_table(spark, data_dir, "text_lines").select("line").collect():
        words = [w for w in r.line.split(" ") if w]
        exact.update(zip(words, words[1:]))
    n = sum(exact.values())
    got = {(r.first_word, r.second_word): r.n_est for r in plan_words.frequent_phrases(spark, data_dir, share=0.001).collect()}
    assert {p for p, c in exact.items() if c >= 0.0011 * n} <= set(got) <= {p for p, c in exact.items() if c >= 0.0009 * n}
    assert all(abs(exact[p] - c) <= 0.00005 * n for p, c in got.items())


def test_response_size_quantiles_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sizes = {}
    for r in (read_table(spark, data_dir, "access_log").dropDuplicates(["request_id"]).where("bytes_sent is not null")
              .selectExpr("lower(host) as host", "date(ts) as day", "bytes_sent").collect()):
        sizes.setdefault((r.host, r.day), []).append(r.bytes_sent)
    got = access_log.response_size_quantiles(spark, data_dir).collect()
    assert {(r.host, r.day): r.requests for r in got} == {k: len(v) for k, v in sizes.items()}
    for r in got:
        own = sizes[r.host, r.day]
        for share, size in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert size in own and sum(s < size for s in own) <= (share + 0.005) * len(own) and sum(s <= size for s in own) >= (share - 0.005) * len(own)
