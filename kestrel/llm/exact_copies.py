"""Exact duplicate removal by progressive refinement.

Texts are compared after collapsing white space. Documents are grouped by
length first, then by a hash of their first characters; only documents that
still share a group have their whole text hashed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import durable, one_spaced

PREFIX_CHARS = 256


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The key combinations that at least two rows hold."""
    return durable(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*keys))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      columns: Sequence[str] = ()) -> DataFrame:
    """Every row with its group of equal texts and whether it stays.

    Returns ``id_col``, ``doc`` (a struct of the requested ``columns``, when
    any), ``keep_id``, ``group_size`` and ``kept``. The row with the smallest
    id stays, rows without an id last; of rows repeated with one id, exactly
    one stays. A null text counts as empty. An empty table gives no rows.

    Groups of any size are counted with partial aggregation, and rows meet
    their group in joins whose hot keys Spark can split.
    """
    carried = [F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")] if columns else []
    text = one_spaced(F.col(f"`{text_col}`"))
    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), *carried, text.alias("_text"))
    rows = rows.withColumns({"_length": F.octet_length("_text"),
                             "_prefix": F.xxhash64(F.substring("_text", 1, PREFIX_CHARS))})

    outlines = durable(rows.select("_length", "_prefix"))
    lengths = _shared(outlines, ["_length"])
    suspects = _shared(outlines.join(lengths, "_length", "left_semi"), ["_length", "_prefix"])

    names = ["_id", *(["doc"] if columns else [])]
    alone = (rows.select(*names, "_length", "_prefix").join(suspects, ["_length", "_prefix"], "left_anti")
             .select(*names, F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                     F.lit(True).alias("kept")))

    hashed = durable(rows.join(suspects, ["_length", "_prefix"], "left_semi")
                     .select(*names, F.sha2("_text", 256).alias("_hash")))
    # Read from the checkpoint, the numbers are the same at each use.
    hashed = hashed.withColumn("_row", F.monotonically_increasing_id())
    first = F.min(F.struct(F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    groups = durable(hashed.groupBy("_hash").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size")))
    grouped = hashed.join(groups, "_hash").select(
        *names, F.col("_first.id").alias("keep_id"), "group_size", (F.col("_row") == F.col("_first.row")).alias("kept"))
    return alone.unionByName(grouped).withColumnRenamed("_id", id_col)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    marked = mark_exact_copies(docs, id_col, text_col, docs.columns)
    return marked.where("kept").select("doc.*")
