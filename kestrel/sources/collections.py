"""Small tables built in the session: integer ranges and rows given by the caller."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def integer_range(spark: SparkSession, first: int, last: int, partitions: int | None = None,
                  name: str = "value") -> DataFrame:
    """Integers ``first`` to ``last`` inclusive, in ``partitions`` contiguous partitions.

    The values are generated inside the tasks, so no data passes through the
    driver whatever the range.
    """
    return spark.range(first, last + 1, 1, partitions).toDF(name)


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int | None = None) -> DataFrame:
    """A table from rows held by the caller (for small inputs), optionally spread over ``partitions``."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df
