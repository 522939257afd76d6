"""Resolution of not-modified captures in web archives.

A crawler that asks for a page again may only be told that it has not changed.
Such a capture has no payload of its own: it stands for the latest earlier full
response of the same address, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import durable
from kestrel.operators.joins import bounded_broadcast

# Headers that describe the message itself; a not-modified response must not change them in the stored one.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """``url`` without fragment and default port, scheme and host in small letters, an empty path as ``/``."""
    whole = r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
    scheme, host = F.lower(F.regexp_extract(url, whole, 1)), F.lower(F.regexp_extract(url, whole, 2))
    port = F.when(scheme == "http", ":80$").when(scheme == "https", ":443$").otherwise("$^")
    path = F.regexp_extract(url, whole, 3)
    return F.when(scheme != "", F.concat(scheme, F.lit("://"), F.regexp_replace(host, port, F.lit("")),
                                         F.when(path == "", "/").otherwise(path), F.regexp_extract(url, whole, 4)))


def _small_names(headers: Column) -> Column:
    """Header names in small letters; of names that then agree, the value that sorts last counts."""
    sorted_entries = F.array_sort(F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]), e["value"])))
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(F.aggregate(sorted_entries, empty, lambda m, e: F.map_concat(
        F.map_filter(m, lambda k, _: k != e["col1"]), F.create_map(e["col1"], e["value"]))), empty)


def _latest_full(rows: DataFrame, ranges: int) -> DataFrame:
    """``rows (id, key, at, full)`` with ``latest``, the ``full`` of the nearest earlier row of the same key that has one.

    Rows are cut into ranges over key and time, so an address captured very
    often spreads over several tasks. What a range needs from earlier ones is
    one row for each address that goes on from there.
    """
    ranged = durable(rows.repartitionByRange(ranges, "key", "at", "id").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("range", "key").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1)
    when = F.struct("at", "id", "full")
    ends = ranged.where("full is not null").groupBy("key", "range").agg(F.max(when)["full"].alias("end"))
    spread = ranged.groupBy("key").agg(F.min("range").alias("lo"), F.max("range").alias("hi")).where("lo < hi")
    places = spread.select("key", F.explode(F.sequence("lo", "hi")).alias("range")).join(ends, ["key", "range"], "left")
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = places.select("key", "range", F.last("end", ignorenulls=True).over(before).alias("carried"))
    return (ranged.withColumn("near", F.last("full", ignorenulls=True).over(earlier))
            .join(bounded_broadcast(durable(carried.where("carried is not null"))), ["key", "range"], "left")
            .withColumn("latest", F.coalesce("near", "carried")).drop("range", "near", "carried"))


def resolve_revisits(captures: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every capture with the payload it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (map) and ``payload``. The result has these and ``refers_to``,
    the full response that a not-modified capture (status 304) stands for.

    That is the latest capture with status 200 of the same canonical address
    that comes earlier, by time and then by ``record_id``. When both have an
    ``ETag`` these must agree, apart from the mark of weak ones; otherwise, when
    both have one, ``Last-Modified`` must. A resolved capture takes over the
    stored payload and headers, updated by its own except for
    :data:`FIXED_HEADERS`. Captures that cannot be resolved, or lack an address
    or a time, keep what they have. ``record_id`` must be unique.
    """
    ranges = ranges or int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = _small_names(F.col("headers"))
    tag = F.regexp_replace(names["etag"], "^W/", "")
    outline = captures.select("record_id", canonical_url(F.col("url")).alias("key"), "captured_at", "status",
                              tag.alias("tag"), names["last-modified"].alias("changed")).where(
        "key is not null and captured_at is not null and status in (200, 304)")
    stored = F.when(F.col("status") == 200, F.struct("record_id", "tag", "changed"))
    latest = _latest_full(outline.select(F.col("record_id").alias("id"), "key", F.col("captured_at").alias("at"), "status",
                                         "tag", "changed", stored.alias("full")), ranges)
    agree = (F.when(F.col("tag").isNotNull() & F.col("latest.tag").isNotNull(), F.col("tag") == F.col("latest.tag"))
             .when(F.col("changed").isNotNull() & F.col("latest.changed").isNotNull(),
                   F.col("changed") == F.col("latest.changed")).otherwise(True))
    found = durable(latest.where((F.col("status") == 304) & F.col("latest").isNotNull() & agree)
                    .select(F.col("id").alias("record_id"), F.col("latest.record_id").alias("refers_to")))

    own = captures.select("record_id", "url", "captured_at", "status", names.alias("headers"), "payload")
    full = own.where("status = 200").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored_headers"),
                                            F.col("payload").alias("stored_payload"))
    links = bounded_broadcast(found)
    updates = F.map_filter("headers", lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored_headers", lambda k, _: ~F.map_contains_key(updates, k))
    resolved = own.drop("payload").join(links, "record_id").join(full, "refers_to").select(
        "record_id", "url", "captured_at", "status", F.map_concat(kept, updates).alias("headers"),
        F.col("stored_payload").alias("payload"), "refers_to")
    others = own.join(links, "record_id", "left_anti").withColumn("refers_to", F.lit(None).cast(own.schema["record_id"].dataType))
    return resolved.unionByName(others)
