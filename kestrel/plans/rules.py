"""Rule scoring of word messages, and the rule-by-blocklist product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import words
from kestrel.operators.joins import bounded_broadcast, cartesian
from kestrel.operators.records import distinct_records
from kestrel.sources.tables import RECORD_KEY, read_table

KEY_COLS = list(RECORD_KEY)


def score_messages(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per distinct record: the sum of its words' rule weights (0 without a rule) and its word count.

    The words are joined to the rules, which are broadcast behind a size check.
    """
    records = distinct_records(messages.select(*KEY_COLS, "msg_key", "value"))
    occ = records.select(*KEY_COLS, "msg_key", F.explode_outer(words("value")).alias("word"))
    weights = bounded_broadcast(rules.select(F.col("rule_key").alias("word"), "weight"))
    return occ.join(weights, "word", "left").groupBy(*KEY_COLS, "msg_key").agg(
        F.coalesce(F.sum(F.col("weight").cast("bigint")), F.lit(0)).cast("bigint").alias("score"),
        F.count("word").cast("int").alias("n_words"))


def message_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule score and word count of every distinct word message."""
    return score_messages(read_table(spark, data_dir, "word_messages"),
                          read_table(spark, data_dir, "weight_rules"))


def score_totals_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rule score and number of distinct records per sending device."""
    scores = message_rule_scores(spark, data_dir)
    return scores.groupBy("msg_key").agg(F.sum("score").cast("bigint").alias("score"),
                                         F.count(F.lit(1)).alias("n_records"))


def rule_blocklist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a weight rule and a blocklist entry."""
    rules = read_table(spark, data_dir, "weight_rules").select("rule_key", "weight")
    blocked = read_table(spark, data_dir, "blocklist").select("blocked_word", "listed_at")
    return cartesian(rules, blocked)


def blocked_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocklist word: how many word occurrences of distinct messages it blocks, and in how
    many records, counting an occurrence when the word was listed at or before its broker time.

    Repeated entries of a word act once: the earliest listing decides. The
    listing table is reduced to one row per word and broadcast behind a size
    check; the counts combine partially before the shuffle.
    """
    messages = distinct_records(read_table(spark, data_dir, "word_messages")
                                .select(*KEY_COLS, "value", "kafka_ts"))
    occ = messages.select(*KEY_COLS, "kafka_ts", F.explode(words("value")).alias("word"))
    listed = (read_table(spark, data_dir, "blocklist").groupBy("blocked_word")
              .agg(F.min("listed_at").alias("first_listed")))
    hits = occ.join(bounded_broadcast(listed), (occ["word"] == listed["blocked_word"])
                    & (listed["first_listed"] <= occ["kafka_ts"]))
    per_record = hits.groupBy("blocked_word", *KEY_COLS).agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("blocked_word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("records"))


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending device (message key as stored, null its own group): distinct records,
    word occurrences, and first and last broker time.

    All measures combine partially before the shuffle on the key, so the
    device that sends a large share of the records adds one row per task.
    """
    records = distinct_records(read_table(spark, data_dir, "word_messages")
                               .select(*KEY_COLS, "msg_key", "value", "kafka_ts"))
    return records.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.size(words("value"))).cast("bigint").alias("words"),
        F.min("kafka_ts").alias("first_seen"),
        F.max("kafka_ts").alias("last_seen"))
