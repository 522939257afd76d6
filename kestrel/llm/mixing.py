"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a target in words. Complete passes over the source come first;
what is left of the target is filled by a weighted sample: each document draws
an exponential key scaled by its quality weight (Efraimidis and Spirakis), the
documents of a source are sorted by key, and those whose running total stays
within the rest are taken. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import durable, whole_rows, word_count
from kestrel.operators.joins import bounded_broadcast
from kestrel.operators.ordering import running_sum

SHARE = 1.5
MAX_PASSES = 2.0
WEIGHTS = (5.0, 2.0, 1.0)


def prose_weight(text: Column) -> Column:
    """Share of letters and spaces in ``text``, from 0.05 to 1: plain prose of any script weighs most. Capitals do not count."""
    rest = F.regexp_count(text, F.lit(r"[^\p{Ll}\p{Lo}\p{Lm}\p{M} ]"))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - rest / F.greatest(F.length(text), F.lit(1))), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_passes: float = MAX_PASSES) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row per source.

    Sources by name, null last, take the ``weights`` in turn. They divide
    ``share`` times all words; no target exceeds ``max_passes`` times its
    source, and the excess goes to the others by weight. All sources below
    their limit then have one common ratio of target to weight, the largest
    ratio found when limits are taken out in the order in which they bind.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")),
                              "limit": F.col("source_size") * F.lit(float(max_passes))})
    binding = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(binding.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(binding.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    ratio = rows.withColumn("ratio", (budget - before) / weight_left)
    target = F.least("limit", F.max("ratio").over(everything) * F.col("weight"))
    return ratio.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_passes: float = MAX_PASSES, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``docs (id, source, size, quality)``.

    Adds ``source_size``, ``target`` and ``copies``. The document at the edge
    of a target is taken when more than half of it fits, so a source misses its
    target by at most half a document. Keys depend on the id and ``seed`` only,
    so another run takes the same documents; rows repeated with one id and size
    share a key. A null source is a source, a null size is 0, and a null or
    non-positive quality counts as 0.05. An empty table gives no rows.

    A source may hold most rows: its running totals are made over ranges of
    keys in parallel.
    """
    uniform = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(F.lit(0.05))
    rows = durable(docs.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                               (-F.log(uniform) / quality).alias("key")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_passes)
    summed = running_sum(rows, "size", ["key", "id", "size"], ["source"], out_col="before", inclusive=False)
    t = bounded_broadcast(durable(targets.withColumnRenamed("source", "_source")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    extra = (F.col("before") + F.col("size") / 2 < rest).cast("int")
    return (summed.join(t, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("passes", passes.cast("int"))
            .select("id", "source", "size", "source_size", "target", (F.col("passes") + extra).alias("copies")))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """``docs`` as ``(id, source, size, quality)``, sized in words and weighed by :func:`prose_weight`."""
    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                       word_count(text).alias("size"), prose_weight(text).alias("quality"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged.

    Rows are matched by id and size; where these repeat, each of them comes as
    often as the most taken one.
    """
    taken = (mix_sources(document_sizes(docs, id_col, text_col, source_col)).where("copies > 0")
             .groupBy("id", "size").agg(F.max("copies").alias("copies")))
    rows = whole_rows(docs, doc_id=F.col(f"`{id_col}`"), words=word_count(F.col(f"`{text_col}`")))
    matched = rows.join(bounded_broadcast(durable(taken)), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("words") == F.col("size")))
    return matched.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
