"""Keyed and global aggregation with built-in, partially aggregated functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import words


def word_occurrences(lines: DataFrame, text_col: str, keep: Sequence[str] = (),
                     with_position: bool = False) -> DataFrame:
    """One row per word of each line (split on U+0020, empty tokens dropped).

    ``keep`` columns are carried along; ``with_position`` adds the 0-based
    ``pos`` of the word among the line's words.
    """
    arr = words(text_col)
    if with_position:
        return lines.select(*keep, F.posexplode(arr).alias("pos", "word"))
    return lines.select(*keep, F.explode(arr).alias("word"))


def count_by(df: DataFrame, keys: Sequence[str], out_col: str = "n") -> DataFrame:
    """Row count per key; partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def word_count(lines: DataFrame, text_col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every word, optionally per ``by`` group (for example per file)."""
    return count_by(word_occurrences(lines, text_col, keep=by), [*by, "word"])


def sum_by(df: DataFrame, keys: Sequence[str], value: str, total_col: str = "total",
           count_col: str | None = "n", zero: int | Column = 0) -> DataFrame:
    """64-bit sum of ``value`` per key plus a seed applied once per key.

    The seed is added after the merge of partial sums, so it counts once per
    key whatever the partitioning.
    """
    seed = zero if isinstance(zero, Column) else F.lit(zero).cast("bigint")
    aggs = [(F.sum(F.col(value).cast("bigint")) + seed).alias(total_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def grand_total(df: DataFrame, value: str, zero: int = 0) -> DataFrame:
    """One row: seed plus the 64-bit sum of ``value``; the seed when there are no rows."""
    return df.agg((F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint"))
                   + F.lit(zero).cast("bigint")).alias("total"))


def exact_mean(df: DataFrame, value: str) -> DataFrame:
    """Mean of the non-null values as a mergeable (sum, count) pair.

    The sum is exact (38-digit decimal), so the mean does not depend on the
    order in which partial sums merge; null when no value is present.
    """
    total = F.sum(F.col(value).cast("decimal(38,0)"))
    n = F.count(F.col(value))
    return df.agg(
        F.when(n > 0, total.cast("double") / n).alias("avg_age"),
        n.alias("n"))


def approx_distinct(col: str, lg_config_k: int = 16) -> Column:
    """HyperLogLog estimate of the number of distinct non-null values, as double.

    Each task builds a compact, mergeable sketch of ``2^lg_config_k`` registers
    (relative standard error about ``1.04 / sqrt(2^lg_config_k)``, 0.4% at 16)
    and only the sketches are shuffled and merged. Small sets are counted
    exactly in the sketch's sparse mode. No values, 0.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def group_rows(df: DataFrame, key: str, out_col: str = "rows", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key with all of its rows (or their ``columns``) as a list of structs.

    The list of a key is built in one task, so the largest group must fit in
    an executor; prefer a reducing aggregate where one exists.
    """
    return df.groupBy(key).agg(F.collect_list(F.struct(*(columns or df.columns))).alias(out_col))
