import os

from pyspark.sql import functions as F

from kestrel.functions.sql_functions import register_add_name, register_avg_age
from kestrel.sources.partition_sink import export_partitions, parquet_file_store
from kestrel.sources.store import materialise
from kestrel.sources.text import read_lines
from kestrel.plans.words import word_count_job

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_add_name_in_sql(spark):
    register_add_name(spark)
    spark.createDataFrame([("zhangsan", 10), ("lisi", 20), (None, 30)], "name string, age bigint") \
        .createOrReplaceTempView("people_view")
    got = [r.label for r in spark.sql("SELECT addName(name) AS label FROM people_view ORDER BY age").collect()]
    assert got == ["Name:zhangsan", "Name:lisi", "Name:null"]
    plan = spark.sql("SELECT addName(name) FROM people_view")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_avg_age_equals_builtin_at_any_partitioning(spark):
    rows = [(a,) for a in [10, 20, None, 7, -3, 2147483647]]
    register_avg_age(spark)
    for n in (1, 3):
        spark.createDataFrame(rows, "age bigint").repartition(n).createOrReplaceTempView("ages")
        a = spark.sql("SELECT avgAge(age) AS a FROM ages").first().a
        b = spark.sql("SELECT avg(age) AS b FROM ages").first().b
        assert abs(a - b) < 1e-9 and a == (10 + 20 + 7 - 3 + 2147483647) / 5
    spark.createDataFrame([(None,)], "age bigint").createOrReplaceTempView("ages")
    assert spark.sql("SELECT avgAge(age) AS a FROM ages").first().a is None


def test_read_lines_and_word_count_job(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("hello world\nhello spark")
    with open(os.path.join(folder, "user.json"), "w") as f:
        f.write('{"name":"zhangsan","age":10}\n{"name":"lisi","age":30}\n{"name":"wangwu","age":20}')
    assert read_lines(spark, folder).count() == 5
    counts = {r.word: r.n for r in word_count_job(spark, folder, os.path.join(scratch, "out")).collect()}
    assert counts["hello"] == 2 and counts["world"] == 1 and counts["spark"] == 1
    assert counts['{"name":"lisi","age":30}'] == 1 and len(counts) == 6


def derby_people(spark, scratch, n=10):
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    spark.createDataFrame([(i, f"p{i}", 20 + i) for i in range(1, n + 1)], "id bigint, name string, age int") \
        .write.jdbc(url, "PEOPLE", properties=DERBY)
    return url


def test_partition_export(spark, scratch):
    df = (spark.range(0, 1000, 1, 4).withColumn("s", F.col("id").cast("string"))
          .withColumn("s", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("s")))
          .withColumn("ts", F.timestamp_seconds(F.col("id"))))
    store = os.path.join(scratch, "store")
    report = export_partitions(df, parquet_file_store(store)).collect()
    assert sorted(r.part for r in report) == [0, 1, 2, 3] and sum(r.rows for r in report) == 1000
    back = spark.read.parquet(store)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(back.collect()) == sorted(df.collect())
    uri = export_partitions(df, parquet_file_store("file:" + os.path.join(scratch, "store2"))).collect()
    assert sum(r.rows for r in uri) == 1000 and spark.read.parquet(os.path.join(scratch, "store2")).count() == 1000
    again = export_partitions(df, parquet_file_store(store)).collect()
    assert sum(r.rows for r in again) == 1000 and spark.read.parquet(store).count() == 2000


def test_materialise_cuts_source(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.range(5).write.parquet(src)
    stored = materialise(spark.read.parquet(src), os.path.join(scratch, "copy"))
    spark.range(100, 103).write.mode("append").parquet(src)
    assert stored.count() == 5


def test_offsets_of_text_lines(spark, scratch):
    from kestrel.sources.text import read_lines_with_offsets
    path = os.path.join(scratch, "t.txt")
    # Made-up text with a decomposed accent and a carriage return.
    text = "hello world\nété\r\n\nlast"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    got = [(r.byte_offset, r.line) for r in read_lines_with_offsets(spark, path).orderBy("byte_offset").collect()]
    expected, offset = [], 0
    for line in text.split("\n"):
        expected.append((offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert got == expected
