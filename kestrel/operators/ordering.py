"""Total orders, positions, running totals and top-k without a single-task sort.

A window with no partition key moves every row into one task. The operators
here instead range-partition the rows on the full sort key, number or sum rows
inside each range in parallel, and add the totals of the earlier ranges, which
form a table with one row per range (and group), not per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

_RANGE = "_kestrel_range"
_LOCAL = "_kestrel_local"
_TOTAL = "_kestrel_total"
_OFFSET = "_kestrel_offset"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _n_ranges(df: DataFrame, n_ranges: int | None) -> int:
    if n_ranges:
        return n_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, keys: list[Column], n_ranges: int | None) -> DataFrame:
    """Rows range-partitioned on ``keys`` with the range index as a column.

    The range bounds come from sampling, so the result is checkpointed: every
    later use sees the same assignment, and the lineage is cut for recovery.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(_n_ranges(df, n_ranges), *keys)
              .withColumn(_RANGE, F.spark_partition_id()))
    return ranged.checkpoint(eager=True)


def global_positions(df: DataFrame, order: Sequence[Column | str], out_col: str = "pos",
                     total_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must break all ties (end it with a unique key) for the positions
    to be repeatable. Positions run from 1 to the row count without gaps.

    The rows are sorted once (a range exchange, then a sort inside each
    partition) and each row is tagged in the same stage with its partition
    and its index inside it. That result is checkpointed, so the per-partition
    counts and the final pass see the same partitions; the counts become
    offsets in a table of one row per partition, which is broadcast. With
    ``total_col`` the row count is added as well. The index inside a
    partition has 33 bits, which is checked.
    """
    checkpoint_root(df.sparkSession)
    keys = _cols(order)
    tagged = (df.orderBy(*keys)
              .withColumn(_RANGE, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias(_TOTAL))
    largest = counts.agg(F.max(_TOTAL)).first()[0] or 0
    if largest >= 1 << 33:
        raise ValueError(f"a sorted partition holds {largest} rows, more than the 2^33 the row index allows; "
                         "raise spark.sql.shuffle.partitions")
    everything = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        _RANGE,
        F.coalesce(F.sum(_TOTAL).over(Window.orderBy(_RANGE).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET),
        F.sum(_TOTAL).over(everything).alias("_kestrel_all_rows"))
    # The index inside a partition is the low 33 bits of the monotonic id.
    local = F.col(_LOCAL) - F.shiftleft(F.col(_RANGE).cast("bigint"), 33)
    out = (tagged.join(F.broadcast(offsets), _RANGE)
           .withColumn(out_col, (F.col(_OFFSET) + local + 1).cast("bigint")))
    if total_col:
        out = out.withColumn(total_col, F.col("_kestrel_all_rows").cast("bigint"))
    return out.drop(_RANGE, _LOCAL, _OFFSET, "_kestrel_all_rows")


def running_sum(df: DataFrame, value: Column | str, order: Sequence[Column | str],
                partition_by: Sequence[str] = (), out_col: str = "running",
                inclusive: bool = True, n_ranges: int | None = None) -> DataFrame:
    """Running sum of ``value`` within each ``partition_by`` group, in ``order``.

    A group may be far larger than one task holds (one file of a third of all
    lines): ranges are cut over ``(partition_by, order)``, so a large group
    spans several ranges and each range is summed in its own task. Only the
    first group of a range can have rows in earlier ranges, so the carried
    offsets form a table of at most one row per range, which is broadcast.
    With ``inclusive=False`` each row gets the sum of the rows before it.
    """
    val = F.col(value) if isinstance(value, str) else value
    groups = list(partition_by)
    keys = _cols([*groups, *order])
    ranged = _ranged(df.withColumn(_TOTAL, val), keys, n_ranges)
    totals = ranged.groupBy(_RANGE, *groups).agg(F.sum(_TOTAL).alias("_kestrel_range_total"))
    before = Window.partitionBy(*groups).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.select(_RANGE, *[F.col(g).alias(f"_kestrel_g{i}") for i, g in enumerate(groups)],
                             F.sum("_kestrel_range_total").over(before).alias(_OFFSET))
               .where(F.col(_OFFSET).isNotNull()))
    frame = (Window.partitionBy(_RANGE, *groups).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    local = ranged.withColumn(_LOCAL, F.coalesce(F.sum(_TOTAL).over(frame), F.lit(0)))
    cond = local[_RANGE] == carried[_RANGE]
    for i, g in enumerate(groups):
        cond = cond & local[g].eqNullSafe(carried[f"_kestrel_g{i}"])
    joined = local.join(F.broadcast(carried), cond, "left")
    return (joined.withColumn(out_col, F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_LOCAL))
            .drop(carried[_RANGE]).drop(*[f"_kestrel_g{i}" for i in range(len(groups))])
            .drop(_RANGE, _LOCAL, _OFFSET, _TOTAL))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Planned as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, never a full sort.
    """
    keys = _cols(order)
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def first_row(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """The first row in ``order``; no row for an empty input."""
    return df.orderBy(*_cols(order)).limit(1)
