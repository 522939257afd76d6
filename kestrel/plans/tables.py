"""Row counts of the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import INPUT_TABLES, read_table


def table_row_counts(spark: SparkSession, data_dir: str, tables: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """One row per table: its name and its number of rows, copies and invalid rows included.

    Each count is a distributed aggregate; Parquet answers it from file
    metadata without reading column data.
    """
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t).alias("table_name"), "n_rows") for t in tables]
    return reduce(lambda a, b: a.unionByName(b), counts)
