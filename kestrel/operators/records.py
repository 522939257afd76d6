"""Message records: redelivered copies and payload validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.payload import parse_int32
from kestrel.sources.tables import RECORD_KEY


def distinct_records(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record id; redelivered copies are identical, so any copy serves.

    Copies are combined inside every task before the shuffle (a partial
    aggregate on the id), so even a record copied en masse crosses the
    shuffle once per task, and each id's few remaining copies spread evenly.
    """
    return df.dropDuplicates(list(key))


def with_amount(df: DataFrame, value_col: str = "value", out_col: str = "amount") -> DataFrame:
    """Add the validated 32-bit amount of each record's payload (null when invalid)."""
    return df.withColumn(out_col, parse_int32(value_col))


def valid_orders(orders: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Distinct order records with a valid payload, with ``amount`` added.

    Filtering before deduplication keeps invalid rows out of the shuffle.
    """
    return distinct_records(with_amount(orders).where(F.col("amount").isNotNull()), key)


def rejected_orders(orders: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Distinct order records whose payload is not a valid 32-bit integer."""
    return distinct_records(with_amount(orders).where(F.col("amount").isNull()), key).drop("amount")
