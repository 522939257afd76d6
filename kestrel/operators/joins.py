"""Joins, lookups with defaults, cogroups and Cartesian products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest side, in measured bytes, that is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Fixed widths used to measure rows; strings and binaries are measured exactly.
_FIXED_WIDTH = {"boolean": 1, "tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4,
                "double": 8, "date": 4, "timestamp": 8, "timestamp_ntz": 8}


def measured_bytes(df: DataFrame) -> int:
    """Bytes of ``df``'s values, measured by one aggregate over the table.

    Strings and binaries count their actual byte length; other types their
    fixed width (nested types their JSON text length).
    """
    sizes = []
    for field in df.schema.fields:
        name = field.dataType.simpleString()
        col = F.col(f"`{field.name}`")
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif name in _FIXED_WIDTH:
            sizes.append(F.lit(_FIXED_WIDTH[name]))
        else:
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0)))
    total = sum(sizes[1:], sizes[0]) if sizes else F.lit(0)
    return int(df.agg(F.coalesce(F.sum(total), F.lit(0))).first()[0])


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its measured size is at most ``max_bytes``, else unchanged.

    The size is measured (one scan of the small side), so a side that grows
    past the bound falls back to a shuffle join, which adaptive execution can
    still split when a key is skewed.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def lookup_with_default(df: DataFrame, rules: DataFrame, left_key: str, rule_key: str,
                        value: str, default: int | Column = 0, out_col: str | None = None,
                        max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach ``rules.value`` where ``df[left_key] == rules[rule_key]``, else ``default``.

    Rule keys must be unique. The rule table is broadcast behind a size check.
    """
    out = out_col or value
    dflt = default if isinstance(default, Column) else F.lit(default)
    r = bounded_broadcast(rules.select(F.col(rule_key).alias("_kestrel_rule_key"),
                                       F.col(value).alias("_kestrel_rule_value")), max_bytes)
    return (df.join(r, df[left_key] == r["_kestrel_rule_key"], "left")
            .withColumn(out, F.coalesce(F.col("_kestrel_rule_value"), dflt))
            .drop("_kestrel_rule_key", "_kestrel_rule_value"))


def attach_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Attach one shared value to every row.

    A literal is compiled into the plan and shipped with every task, which is
    what a broadcast of one small value amounts to.
    """
    return df.withColumn(name, F.lit(value))


def cartesian(left: DataFrame, right: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every pair of a left row and a right row; the output has ``|left| * |right|`` rows.

    The right side is broadcast when its measured size allows, so the left
    side is never shuffled; otherwise Spark's partitioned Cartesian product runs.
    """
    return left.crossJoin(bounded_broadcast(right, max_broadcast_bytes))


def sorted_lists(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """One row per key with its values as an ascending list, repeats and nulls kept.

    Rows are first reduced to ``(key, value, copies)`` with partial aggregation,
    so a hot key with many repeated values shuffles one row per distinct value,
    not one per occurrence; the list is rebuilt from the runs.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_kestrel_copies"))
    runs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                                F.col("_kestrel_copies").alias("c"))))
    return counted.groupBy(key).agg(
        F.flatten(F.transform(runs, lambda r: F.array_repeat(r["v"], r["c"].cast("int")))).alias(out))


def unique_key_lists(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """The one-element list of each row's value, for a side whose key is unique (no shuffle)."""
    return df.select(key, F.array(F.col(value)).alias(out))


def full_cogroup(left_lists: DataFrame, right_lists: DataFrame, key: str) -> DataFrame:
    """Match per-key lists of two sides; a key missing on one side gets an empty list there."""
    left_out = [c for c in left_lists.columns if c != key][0]
    right_out = [c for c in right_lists.columns if c != key][0]
    joined = left_lists.join(right_lists, key, "full_outer")
    return joined.select(
        key,
        F.coalesce(F.col(left_out), F.array().cast(left_lists.schema[left_out].dataType)).alias(left_out),
        F.coalesce(F.col(right_out), F.array().cast(right_lists.schema[right_out].dataType)).alias(right_out))


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_out: str, right_out: str) -> DataFrame:
    """One row per key found on either side, with each side's values as an ascending list.

    Null values are kept as null elements; a missing side gives an empty list.
    """
    return full_cogroup(sorted_lists(left, key, left_value, left_out),
                        sorted_lists(right, key, right_value, right_out), key)


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Column,
               max_broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inner equi-join; the right side is broadcast when its measured size allows."""
    r = bounded_broadcast(right, max_broadcast_bytes) if max_broadcast_bytes else right
    return left.join(r, on, "inner")


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, slot: int, out_col: str) -> DataFrame:
    """Every left row with the latest right row of the same ``keys`` at or before it, as the struct ``out_col``.

    Both sides have ``keys`` and the bigint ``at``. The struct holds ``at`` and
    the other columns of the right side; of right rows at one place, the one
    whose columns sort last counts. It is null where there is no such row. Null
    keys match nothing.

    Rows are cut into slots of ``slot`` units of ``at``, so a key with very many
    rows spreads over several tasks. What a slot needs from earlier ones is one
    row. Without keys, all slots are ordered in one task: choose ``slot`` so
    that their number stays small.
    """
    others = [c for c in right.columns if c not in keys and c != at]
    found = F.struct(at, *others)
    rows = (left.select(*keys, at, F.struct(*left.columns).alias("_row"))
            .unionByName(right.dropna(subset=[*keys, at]).select(*keys, at, found.alias("_found")), allowMissingColumns=True)
            .withColumn("_slot", F.col(at) - F.pmod(F.col(at), F.lit(slot))))
    places = [*keys, "_slot"]

    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*places).agg(F.max("_found").alias("_last"))
               .select(*places, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
               .where("_carried is not null"))
    so_far = (Window.partitionBy(*places).orderBy(at, F.col("_row").isNotNull(), "_found")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = rows.withColumn("_near", F.last("_found", ignorenulls=True).over(so_far)).where("_row is not null")
    return near.join(carried, places, "left").select("_row.*", F.coalesce("_near", "_carried").alias(out_col))
