"""What visitors search for, and whether the text folder answers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import words
from kestrel.operators.joins import bounded_broadcast
from kestrel.operators.records import distinct_records
from kestrel.session import work_folder
from kestrel.sources.store import materialise
from kestrel.sources.tables import read_table


def search_terms(path: F.Column) -> F.Column:
    """Small-letter terms of a request for ``/search?q=...``, split at ``+`` and spaces; null for other requests."""
    after = F.when(F.substring_index(path, "?", 1) == "/search", F.expr("substring(path, length('/search?') + 1)"))
    searched = F.get(F.filter(F.split(after, "&"), lambda piece: piece.startswith("q=")), F.lit(0))
    return F.filter(F.split(F.lower(F.substring(searched, 3, 2**31 - 1)), "[+ ]"), lambda term: term != "")


def files_with_all(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """``(query, files)``: how many files of ``postings (term, file)`` hold every term of ``queries (query, terms)``.

    Only the files with a query's rarest term are looked at further, so terms
    that most files hold are never paired with all of them.
    """
    held = materialise(postings.groupBy("term").agg(F.count(F.lit(1)).alias("files")), work_folder(queries.sparkSession, "terms"))
    asked = queries.select("query", F.explode(F.array_distinct("terms")).alias("term"))
    by_query = Window.partitionBy("query")
    ranked = (asked.join(bounded_broadcast(held), "term", "left").withColumn("files", F.coalesce("files", F.lit(0)))
              .withColumns({"n_terms": F.count(F.lit(1)).over(by_query), "rarest": F.min(F.struct("files", "term")).over(by_query)}))
    ranked = materialise(ranked.select("query", "term", "n_terms", "rarest"), work_folder(queries.sparkSession, "ranked_terms"))
    single = ranked.where("n_terms = 1").select("query", "rarest.files")
    several = ranked.where("n_terms > 1")
    near = (several.where("term = rarest.term").join(postings, "term").select("query", "n_terms", "file")
            .join(several.where("term <> rarest.term").select("query", "term"), "query"))
    whole = near.join(postings, ["term", "file"]).groupBy("query", "file").agg(F.count(F.lit(1)).alias("met"), F.first("n_terms").alias("n_terms"))
    return single.union(whole.where("met = n_terms - 1").groupBy("query").agg(F.count(F.lit(1)).alias("files")))


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search that visitors made, how often, and how many text files hold all its terms."""
    requests = distinct_records(read_table(spark, data_dir, "access_log").where("path like '/search?%'").select("request_id", "path"), ["request_id"])
    searches = requests.select(search_terms(F.col("path")).alias("terms")).where(F.size("terms") > 0)
    counted = materialise(searches.groupBy(F.array_join("terms", " ").alias("query")).agg(
        F.count(F.lit(1)).alias("searches"), F.first("terms").alias("terms")), work_folder(spark, "searches"))
    wanted = bounded_broadcast(counted.select(F.explode("terms").alias("term")).distinct())
    lines = read_table(spark, data_dir, "text_lines").select(F.col("file_name").alias("file"), F.explode(words(F.lower("line"))).alias("term"))
    postings = materialise(lines.join(wanted, "term", "left_semi").select("term", "file").distinct(), work_folder(spark, "term_files"))
    return (counted.join(files_with_all(counted.select("query", "terms"), postings), "query", "left")
            .select("query", "searches", F.coalesce("files", F.lit(0)).alias("files")))
