"""Table layout: rebalancing, compaction, co-location and contiguous slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import global_positions


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` partitions of near-equal size, rows unchanged.

    Round-robin placement ignores the values, so a hot key cannot unbalance it.
    """
    return df.repartition(n)


def colocate(df: DataFrame, n: int, key: str | Sequence[str], part_col: str | None = "part") -> DataFrame:
    """Hash-partition rows on ``key`` into ``n`` partitions (nulls form one key).

    All rows of one key land in one partition; with ``part_col`` the partition
    index is added as a column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = df.repartition(n, *keys)
    return out.withColumn(part_col, F.spark_partition_id()) if part_col else out


def partition_index(df: DataFrame, col: str = "part") -> DataFrame:
    """Tag each row with the index of the partition it is in."""
    return df.withColumn(col, F.spark_partition_id())


def rows_per_partition(df: DataFrame, part_col: str = "part", out_col: str = "n_rows") -> DataFrame:
    """Row count of each non-empty partition of ``df`` as it stands."""
    return df.groupBy(F.spark_partition_id().alias(part_col)).agg(F.count(F.lit(1)).alias(out_col))


def modulo_slots(df: DataFrame, key: str, n: int, slot_col: str = "slot") -> DataFrame:
    """Add the slot ``key mod n``, taken non-negative, as a hash partitioner of integers places rows."""
    return df.withColumn(slot_col, F.pmod(F.col(key), F.lit(n)).cast("int"))


def contiguous_slices(df: DataFrame, order: Sequence[Column | str], n: int,
                      slice_col: str = "slice") -> DataFrame:
    """Split rows into ``n`` contiguous slices of the total ``order``.

    The row with 0-based rank ``r`` of ``N`` goes to ``floor(r * n / N)``, so
    slices follow the order and differ in size by at most one.
    """
    ranked = global_positions(df, order, "_kestrel_pos", total_col="_kestrel_rows")
    return (ranked.withColumn(
        slice_col,
        F.floor((F.col("_kestrel_pos") - 1) * F.lit(n) / F.col("_kestrel_rows")).cast("int"))
        .drop("_kestrel_pos", "_kestrel_rows"))


def gather(df: DataFrame, group: str, value: str, list_col: str, joined_col: str | None = None) -> DataFrame:
    """Gather each group's values into an ascending array, optionally also joined without a separator."""
    out = df.groupBy(group).agg(F.sort_array(F.collect_list(value)).alias(list_col))
    if joined_col:
        out = out.withColumn(joined_col, F.array_join(
            F.transform(list_col, lambda x: x.cast("string")), ""))
    return out


def compact_write(df: DataFrame, path: str, n: int, fmt: str = "parquet") -> str:
    """Write ``df`` as at most ``n`` files, merging partitions without a shuffle.

    ``coalesce`` never adds partitions, so no more files are written than the
    input had partitions. A pure compaction then reads and writes the data
    once, with no shuffle; the price is that the ``n`` writing tasks also do
    the reading, so when heavy work precedes the write, materialise that work
    first (or repartition) to keep it parallel. Returns the path written.
    """
    df.coalesce(n).write.mode("errorifexists").option("maxRecordsPerFile", 0).format(fmt).save(path)
    return path


def gather_partition_rows(df: DataFrame, value: str, part_col: str = "part", list_col: str = "rows") -> DataFrame:
    """One row per non-empty partition with its values in partition order, as an array.

    Each array holds a whole partition, so it is meant for small or already
    reduced tables.
    """
    tagged = df.select(F.spark_partition_id().alias(part_col),
                       F.monotonically_increasing_id().alias("_kestrel_order"), F.col(value).alias("_v"))
    return tagged.groupBy(part_col).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_kestrel_order", "_v"))), lambda s: s["_v"]).alias(list_col))
