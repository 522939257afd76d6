"""Union, bag difference and intersection with explicit null handling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def bag_difference(left: DataFrame, right: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Left rows equal to no right row, left repeats kept; null equals null.

    This is RDD ``subtract``: unlike ``exceptAll`` every copy of a matched value
    goes, and unlike ``subtract`` unmatched copies stay. The right side is
    reduced to its distinct values before the anti join.
    """
    names = list(cols or left.columns)
    r = right.select(*names).distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[c]) for c in names])
    return left.join(r, cond, "left_anti")


def distinct_intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides; nulls compare equal."""
    return left.intersect(right)


def tagged_union(frames: dict[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Union of several frames with a column naming the frame each row came from."""
    return union_all(*[df.withColumn(tag_col, F.lit(name)) for name, df in frames.items()])
