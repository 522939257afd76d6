"""Plain-text folders read as lines, and the offset-keyed text scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(file_name, line)`` for every line of every file under ``path``, any format.

    Lines are split on ``\\n``; a ``\\r`` before it stays part of the line.
    """
    df = (spark.read.option("recursiveFileLookup", str(recursive).lower())
          .option("lineSep", "\n").text(path))
    return df.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def with_byte_offsets(lines: DataFrame, block: Column, order: str) -> DataFrame:
    """``lines (file_name, line, ...)`` with ``byte_offset``, where each line starts in its file.

    Lines end in one newline byte and follow each other by ``(block, order)``.
    Bytes are first summed per block, which moves only totals; the text then
    moves once, to be summed inside its block, so a very large file is spread
    over tasks.
    """
    rows = lines.withColumns({"_block": block, "_bytes": (F.octet_length("line") + 1).cast("bigint")})
    totals = rows.groupBy("file_name", "_block").agg(F.sum("_bytes").alias("_total"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_name", "_block", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("file_name", "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_start") + F.coalesce(F.sum("_bytes").over(inside), F.lit(0))
    return (rows.join(starts, ["file_name", "_block"]).withColumn("byte_offset", offset.cast("bigint"))
            .drop("_block", "_bytes", "_start"))


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, byte_offset, line)`` for every line of every file under ``path``.

    The blocks are the splits in which Spark reads a file. Inside a split the
    lines come in order.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"),
                     F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_row")))
    return with_byte_offsets(lines, F.col("_split"), "_row").select("file_name", "byte_offset", "line")
