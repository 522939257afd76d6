"""Functions callable from SQL: ``addName`` and ``avgAge``."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_add_name(spark: SparkSession, name: str = "addName") -> None:
    """Register ``addName(s)`` = ``'Name:' + s``, with a null ``s`` written ``null``.

    It is a SQL function, so it is inlined into the plan and runs in
    generated code; no Python runs per row.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        "RETURN concat('Name:', coalesce(s, 'null'))")


def register_avg_age(spark: SparkSession, name: str = "avgAge") -> None:
    """Register ``avgAge(x)``: the mean of the non-null values.

    It is Spark's own ``avg`` under another name, so partial sums and counts
    merge before the shuffle. ``avg`` adds up whole numbers as doubles, so very
    large ones can give another last digit in another order; over decimals it
    is exact. Spark has no public way to name an aggregate again; this uses the
    function registry of a classic session.
    """
    registry = spark._jsparkSession.sessionState().functionRegistry()
    avg = spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier("avg")
    registry.createOrReplaceTempFunction(name, registry.lookupFunctionBuilder(avg).get(), "built-in")
