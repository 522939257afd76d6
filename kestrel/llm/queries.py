"""The corpus operators applied to whole input tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import one_spaced
from kestrel.llm.exact_copies import mark_exact_copies
from kestrel.llm.mixing import document_sizes, mix_sources
from kestrel.llm.near_copies import near_copy_groups
from kestrel.llm.packing import default_tokenizer, pack_pieces, token_pieces
from kestrel.llm.phrase_index import contamination
from kestrel.llm.quality import quality_score, train_quality_model
from kestrel.llm.repeats import remove_repeats
from kestrel.llm.resampling import resample
from kestrel.llm.token_counts import count_tokens, default_pieces
from kestrel.llm.url_filters import judge_urls
from kestrel.sources.tables import read_table


# Addresses decided by rule, whatever the classifier says: (host/path, verdict).
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _held_out() -> F.Column:
    """A fixed quarter of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of words and of vocabulary tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_pieces())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict on its address, by rule or else by the classifier."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts, the id that stays and the hash of its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(one_spaced(F.col("text")), 256))
    return mark_exact_copies(docs, columns=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("doc.text_sha256").alias("text_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~_held_out())
    model = train_quality_model(docs, labels)
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its near-duplicate group."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the training mix takes from it."""
    mixed = mix_sources(document_sizes(read_table(spark, data_dir, "documents")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return pack_pieces(token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer()))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it without passages that repeat anywhere."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, edge: edge - total)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), (F.size("spans") / 2).cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and test items that it shares with the benchmark."""
    shared = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return shared.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark's texts and its place in a quarter drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
