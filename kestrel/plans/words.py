"""Word-count jobs over folders of text lines.

Words are the tokens of a line split on U+0020 with empty tokens dropped;
case, punctuation, other white space and Unicode form are kept. Counting is an
explode followed by a partially aggregated count, so frequent words are
combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import code_points
from kestrel.functions.text import words as split_words
from kestrel.operators.aggregate import approx_distinct, word_count, word_occurrences
from kestrel.operators.layout import rebalance
from kestrel.operators.ordering import global_positions, top_k
from kestrel.session import work_folder
from kestrel.sources.store import materialise
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_lines, with_byte_offsets

# Sketch size of the vocabulary estimate: 2^16 registers, a relative standard
# error near 0.4%, so the 2% error bound lies five errors out.
VOCABULARY_SKETCH_LG_K = 16
# Lines summed together when byte offsets are computed.
OFFSET_BLOCK_LINES = 10_000
# Phrases are counted by sketches in so many groups, so that merging them is spread over tasks.
_PHRASE_GROUPS = 64
# Phrases a sketch keeps: its counts are off by at most 3.5 / 131,072 of what it has seen, or 0.0027%.
_PHRASES_TRACKED = 131_072
_PHRASES_PER_GROUP = 10_000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def count_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(word, n)`` over all lines; repeated lines count every time."""
    return word_count(lines, text_col)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words of every file under ``input_path`` and write ``(word, n)`` to ``output_path``.

    Every file is read as plain lines, whatever its format.
    """
    counts = count_words(read_lines(spark, input_path), "line")
    counts.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the text folder, written to an output table and read back."""
    counts = count_words(_lines(spark, data_dir).select("line"))
    path = work_folder(spark, "batch_word_count")
    counts.write.mode("errorifexists").parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def directory_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over text and JSON Lines files alike, every line read as text,
    written to an output table and read back."""
    lines = _lines(spark, data_dir).select("line").unionByName(
        read_table(spark, data_dir, "user_records").select("line"))
    counts = count_words(lines)
    path = work_folder(spark, "directory_word_count")
    counts.write.mode("errorifexists").parquet(path)
    return spark.read.schema(counts.schema).parquet(path)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over multi-line documents: each text is cut into lines at ``\n``,
    then each line into words as everywhere else."""
    docs = read_table(spark, data_dir, "documents").select("text")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line"))
    return count_words(lines)


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per input file."""
    return word_count(_lines(spark, data_dir).select("file_name", "line"), "line", by=["file_name"])


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word in code point order."""
    counts = count_words(_lines(spark, data_dir).select("line"))
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k).select("rank", "word", "n")


def words_by_length_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words with their code-point length and position, longest first, ties by word."""
    distinct = word_occurrences(_lines(spark, data_dir).select("line"), "line").distinct()
    sized = distinct.withColumn("length", code_points("word").cast("int"))
    return global_positions(sized, [F.col("length").desc(), F.col("word").asc()], "pos")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words, with the exact token count."""
    occ = word_occurrences(_lines(spark, data_dir).select("line"), "line")
    return occ.agg(approx_distinct("word", VOCABULARY_SKETCH_LG_K).alias("words_est"),
                   F.count(F.lit(1)).alias("tokens"))


def line_byte_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line keyed by its byte offset in its file (lines end in one newline byte)."""
    out = with_byte_offsets(_lines(spark, data_dir), F.floor(F.col("line_no") / OFFSET_BLOCK_LINES), "line_no")
    return out.select("file_name", "line_no", "byte_offset", "line")


def file_text_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's lines concatenated in line order with no separator, and its line count."""
    lines = _lines(spark, data_dir)
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("file_name").agg(
        F.array_join(F.transform(ordered, lambda s: s["line"]), "").alias("text"),
        F.count(F.lit(1)).alias("n_lines"))


def head_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines by file name (code point order) and line number."""
    ranked = top_k(_lines(spark, data_dir), ["file_name", "line_no"], n, "pos")
    return ranked.select("pos", "file_name", "line_no", "line")


def rebalance_messages(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The word-message table spread over exactly ``n`` partitions of near-equal size."""
    return rebalance(read_table(spark, data_dir, "word_messages"), n)


def file_keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each word is of each file: its count times ``ln(all files / files with the word)``.

    The number of files per word comes from the counts per file and joins them
    again, so a word that every file holds is no group of its own.
    """
    n_files = _lines(spark, data_dir).select("file_name").distinct().count()
    counts = word_count_per_file(spark, data_dir)
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") * F.log(F.lit(n_files) / F.col("files"))
    return counts.join(files, "word").select("file_name", "word", "n", "files", weight.alias("weight"))


def frequent_phrases(spark: SparkSession, data_dir: str, share: float = 0.00015) -> DataFrame:
    """Pairs of neighbouring words that make up at least ``share`` of all pairs, with their estimated number.

    Counted in bounded memory, however many different pairs there are. A number is
    off by at most 0.003% of all pairs, so a pair within that distance of ``share``
    may be missing or present.
    """
    words = F.col("words")
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))
    phrases = (_lines(spark, data_dir).select(split_words("line").alias("words")).where(F.size("words") > 1)
               .select(F.explode(pairs).alias("phrase")))
    group = F.pmod(F.xxhash64("phrase"), F.lit(_PHRASE_GROUPS))
    counted = materialise(phrases.groupBy(group.alias("part")).agg(
        F.count(F.lit(1)).alias("pairs"), F.expr(f"approx_top_k(phrase, {_PHRASES_PER_GROUP}, {_PHRASES_TRACKED})").alias("top")),
        work_folder(spark, "phrases"))
    least = (counted.agg(F.sum("pairs")).first()[0] or 0) * share
    found = counted.select(F.explode("top").alias("found")).select("found.item", F.col("found.count").alias("n_est")).where(F.col("n_est") >= least)
    return found.select(F.substring_index("item", " ", 1).alias("first_word"), F.substring_index("item", " ", -1).alias("second_word"), "n_est")
