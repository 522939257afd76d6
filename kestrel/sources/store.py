"""Durable intermediate tables: write once, then serve later queries from the stored copy."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialise(df: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy.

    The returned frame reads the files, so it no longer depends on the source:
    its lineage is cut and later changes to the source do not reach it. With
    ``partitions`` the rows are first spread over that many files by a
    round-robin shuffle.
    """
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path)
