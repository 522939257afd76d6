"""Access-log jobs: numeric client addresses and per-address and per-network reports.

A request shipped twice appears as identical copies with the same
``request_id``; every report counts each request once by removing copies on
``request_id`` first (an even shuffle: each id has only a few copies). The
per-address aggregates then combine partial results map-side, so the one
address that makes a tenth of all requests costs one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.ipv4 import ipv4_fold, ipv4_to_number, subnet24
from kestrel.functions.time import utc_hour
from kestrel.operators.aggregate import approx_distinct, count_by
from kestrel.operators.joins import join_latest
from kestrel.operators.layout import compact_write
from kestrel.operators.ordering import running_sum, top_k
from kestrel.operators.records import distinct_records
from kestrel.session import work_folder
from kestrel.sources.partition_sink import export_partitions, parquet_file_store
from kestrel.sources.store import materialise
from kestrel.sources.tables import read_table

# Sketch size of the distinct-address estimate: 2^16 registers, a relative
# standard error near 0.4%, so the 3% error bound lies seven errors out.
ADDRESS_SKETCH_LG_K = 16
# Silence after which a client's next request starts a new visit.
VISIT_GAP_MINUTES = 30
# Time within which several addresses count as using an account at once.
SHARED_MINUTES = 10
# Inverse of the rank error of response size quantiles.
SIZE_ACCURACY = 1000
LAST_ADDRESS = 2**32 - 1
# Addresses are looked up in ranges network by network: 65,536 networks of this size.
_NETWORK_SIZE = 2**16


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _requests(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per request with the columns asked for."""
    return distinct_records(_log(spark, data_dir).select("request_id", *cols), ["request_id"])


def with_ip_number(log: DataFrame, ip_col: str = "client_ip", out_col: str = "ip_num") -> DataFrame:
    """Add the numeric IPv4 address (null when not a valid dotted quad)."""
    return log.withColumn(out_col, ipv4_to_number(ip_col))


def access_log_ip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log row, copies kept, with its numeric client address."""
    return with_ip_number(_log(spark, data_dir))


def access_log_ip_fold_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's address by the unvalidated shift-and-or fold, for comparison with old outputs."""
    return _log(spark, data_dir).select("request_id", "client_ip",
                                        ipv4_fold("client_ip").alias("ip_fold"))


def requests_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client address exactly as logged (null is its own address)."""
    return (_requests(spark, data_dir, "client_ip")
            .groupBy("client_ip").agg(F.count(F.lit(1)).alias("n")))


def bytes_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid numeric address: requests, total bytes (0 when unknown) and largest response."""
    reqs = with_ip_number(_requests(spark, data_dir, "client_ip", "bytes_sent"))
    return (reqs.where(F.col("ip_num").isNotNull())
            .groupBy("ip_num")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.max("bytes_sent").alias("max_bytes")))


def addresses_by_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid addresses grouped by /24 network; a group holds at most 256 addresses."""
    addrs = (with_ip_number(_log(spark, data_dir).select("client_ip"))
             .where(F.col("ip_num").isNotNull()).select("ip_num").distinct())
    return (addrs.groupBy(subnet24("ip_num").alias("subnet"))
            .agg(F.sort_array(F.collect_list("ip_num")).alias("addresses"))
            .withColumn("n_addresses", F.size("addresses")))


def request_counts_by_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per /24 network: requests, distinct client addresses and 5xx responses.

    Requests are counted per address first, so a network then has at most 256
    rows and each of them is one distinct client.
    """
    reqs = with_ip_number(_requests(spark, data_dir, "client_ip", "status"))
    per_address = (reqs.where(F.col("ip_num").isNotNull()).groupBy("ip_num")
                   .agg(F.count(F.lit(1)).alias("requests"),
                        F.count(F.when(F.col("status").between(500, 599), True)).alias("errors")))
    return (per_address.groupBy(subnet24("ip_num").alias("subnet"))
            .agg(F.sum("requests").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("clients"),
                 F.sum("errors").cast("bigint").alias("errors")))


def top_addresses_by_bytes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` valid addresses that received the most bytes, ties by address."""
    totals = bytes_by_address(spark, data_dir)
    ranked = top_k(totals, [F.col("total_bytes").desc(), F.col("ip_num").asc()], k)
    return ranked.select("rank", "ip_num", "total_bytes", "requests")


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per virtual host (case kept): HyperLogLog estimate of distinct valid addresses, exact requests."""
    reqs = with_ip_number(_requests(spark, data_dir, "host", "client_ip"))
    return (reqs.groupBy("host")
            .agg(approx_distinct("ip_num", ADDRESS_SKETCH_LG_K).alias("clients_est"),
                 F.count(F.lit(1)).alias("requests")))


def compact_output_files(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The access log written as at most ``n`` files without a shuffle, read back."""
    log = _log(spark, data_dir)
    path = compact_write(log, work_folder(spark, "compact_access_log"), n)
    return spark.read.schema(log.schema).parquet(path)


def partition_sink_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push every access-log row to a file store, one connection per partition; report per partition.

    The report is written out (which runs the export) and read back.
    """
    root = work_folder(spark, "access_log_export")
    store = parquet_file_store(f"{root}/store")
    report = export_partitions(_log(spark, data_dir), store)
    return materialise(report, f"{root}/report")


def hourly_requests_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per virtual host (as stored) and UTC hour: requests, distinct valid client addresses,
    5xx responses and bytes sent, each request once.

    Two partial aggregates instead of a distinct count: first per host, hour
    and address (the busiest address collapses to one row per task), then per
    host and hour, where each non-null address row is one distinct client.
    """
    reqs = with_ip_number(_requests(spark, data_dir, "ts", "host", "client_ip", "status", "bytes_sent"))
    per_address = (reqs.groupBy("host", utc_hour("ts").alias("hour"), "ip_num")
                   .agg(F.count(F.lit(1)).alias("requests"),
                        F.count(F.when(F.col("status").between(500, 599), True)).alias("errors"),
                        F.sum("bytes_sent").alias("bytes_sent")))
    return (per_address.groupBy("host", "hour")
            .agg(F.sum("requests").cast("bigint").alias("requests"),
                 F.count("ip_num").alias("clients"),
                 F.sum("errors").cast("bigint").alias("errors"),
                 F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes_sent")))


def top_pages_by_host(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested pages (paths without query string) of every virtual host, ties by page.

    Hosts are compared in small ASCII letters. Spark keeps only ``k`` pages per
    host in every task before it ranks them.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    pages = _requests(spark, data_dir, "host", "path").select(host.alias("host"), F.substring_index("path", "?", 1).alias("page"))
    order = Window.partitionBy("host").orderBy(F.col("requests").desc(), "page")
    ranked = count_by(pages, ["host", "page"], "requests").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("host", "rank", "page", "requests")


def client_visits(spark: SparkSession, data_dir: str, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Each valid address's requests cut into visits at ``gap_minutes`` of silence, with entry and exit page.

    Requests within one clock slot as long as the gap always belong to one
    visit. They are combined first, so even the busiest client leaves only one
    row per slot to be put in order.
    """
    gap = gap_minutes * 60_000_000
    reqs = with_ip_number(_requests(spark, data_dir, "client_ip", "ts", "path")).where(F.col("ip_num").isNotNull())
    at, request = F.unix_micros("ts"), F.struct("ts", "request_id", "path")
    slots = (reqs.groupBy("ip_num", (at - F.pmod(at, F.lit(gap))).alias("slot"))
             .agg(F.min(request).alias("first"), F.max(request).alias("last"), F.count(F.lit(1)).alias("requests")))
    by_time = Window.partitionBy("ip_num").orderBy("slot")
    silence = F.unix_micros("first.ts") - F.unix_micros(F.lag("last.ts").over(by_time))
    visits = (slots.withColumn("starts", F.when(silence < gap, 0).otherwise(1))
              .withColumn("visit", F.sum("starts").over(by_time)))
    return (visits.groupBy("ip_num", "visit")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
            .select("ip_num", F.col("first.ts").alias("visit_start"), F.col("last.ts").alias("visit_end"), "requests",
                    F.col("first.path").alias("entry_path"), F.col("last.path").alias("exit_path")))


def address_ranges(starts: DataFrame) -> DataFrame:
    """``(owner_id, first_ip, last_ip)`` from ``(owner_id, first_ip)``: a range ends before the next one starts.

    Of owners with one ``first_ip`` the smallest has the range.
    """
    owners = starts.groupBy("first_ip").agg(F.min("owner_id").alias("owner_id"))
    # Counted downwards, the next higher start is the latest one before.
    higher = owners.select((-F.col("first_ip")).alias("down"), F.col("first_ip").alias("next_ip"))
    ended = join_latest(owners.withColumn("down", -F.col("first_ip") - 1), higher, [], "down", _NETWORK_SIZE, "next")
    return ended.select("owner_id", "first_ip", F.coalesce(F.col("next.next_ip") - 1, F.lit(LAST_ADDRESS)).alias("last_ip"))


def requests_by_range(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests and distinct clients of ``log (request_id, client_ip)`` per address range that has any.

    ``ranges`` are as :func:`address_ranges` gives them, without overlaps.
    Requests of valid addresses outside all ranges form one row without owner.
    Each request counts once. Requests are counted per address first, so the
    lookup handles every address once.
    """
    reqs = with_ip_number(distinct_records(log.select("request_id", "client_ip"), ["request_id"]))
    clients = count_by(reqs.where(F.col("ip_num").isNotNull()), ["ip_num"], "requests").withColumnRenamed("ip_num", "at")
    found = join_latest(clients, ranges.withColumn("at", F.col("first_ip")), [], "at", _NETWORK_SIZE, "range")
    inside = F.when(F.col("at") <= F.col("range.last_ip"), F.col("range"))
    return (found.withColumn("range", inside)
            .groupBy("range.owner_id", "range.first_ip", "range.last_ip")
            .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients")))


def traffic_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct clients and bytes of every folder of every virtual host, subfolders included.

    Requests are first added up by client and by the folder they lie in; only
    these sums are then repeated for each folder above.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    folder = F.regexp_extract(F.substring_index("path", "?", 1), r"(?s)^.*/", 0)
    reqs = with_ip_number(_requests(spark, data_dir, "host", "path", "client_ip", "bytes_sent"))
    direct = (reqs.select(host.alias("host"), folder.alias("folder"), "ip_num", "bytes_sent").where("folder <> ''")
              .groupBy("host", "folder", "ip_num").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes_sent").alias("bytes")))
    parts = F.split("folder", "/")
    sections = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    by_client = (direct.select("host", F.explode(sections).alias("section"), "ip_num", "requests", "bytes")
                 .groupBy("host", "section", "ip_num").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")))
    return (by_client.groupBy("host", "section")
            .agg(F.sum("requests").alias("requests"), F.count("ip_num").alias("clients"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))


def shared_accounts(spark: SparkSession, data_dir: str, minutes: int = SHARED_MINUTES) -> DataFrame:
    """Customers whose account was used from several addresses within ``minutes``, with the most at once and when first.

    A request makes its address active for ``minutes``. Only the beginnings and
    ends of an address's activity are put in order and added up, in ranges of
    time, so even an account with very many requests is no task of its own.
    """
    span = minutes * 60_000_000
    reqs = with_ip_number(_requests(spark, data_dir, "client_ip", "user_id", "ts")).where("ip_num is not null and user_id is not null")
    at = F.unix_micros("ts")
    # Requests in one slot as long as the span keep their address active without a break.
    slots = (reqs.groupBy("user_id", "ip_num", (at - F.pmod(at, F.lit(span))).alias("slot"))
             .agg(F.min(at).alias("begins"), (F.max(at) + span).alias("ends")))
    by_time = Window.partitionBy("user_id", "ip_num").orderBy("slot")
    joined = slots.select("user_id", "begins", "ends", F.lag("ends").over(by_time).alias("before"), F.lead("begins").over(by_time).alias("after"))
    edges = joined.select("user_id", F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.when(F.col("begins") <= F.col("before"), 0).otherwise(1).alias("change")),
        F.struct(F.col("ends").alias("at"), F.when(F.col("after") <= F.col("ends"), 0).otherwise(-1).alias("change")))).alias("edge"))
    changes = edges.where("edge.change <> 0").groupBy("user_id", F.col("edge.at").alias("at")).agg(F.sum("edge.change").alias("change"))
    most = F.max(F.struct("addresses", (-F.col("at")).alias("earlier")))
    return (running_sum(changes, "change", ["at"], ["user_id"], "addresses").groupBy("user_id").agg(most.alias("most"))
            .where("most.addresses >= 2")
            .select("user_id", F.col("most.addresses").alias("addresses"), F.timestamp_micros(-F.col("most.earlier")).alias("reached_at")))


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of known response sizes per virtual host and UTC day.

    Every task sends a sketch of each group. The share of smaller responses is
    right to within ``1 / SIZE_ACCURACY``.
    """
    host = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    sizes = _requests(spark, data_dir, "host", "ts", "bytes_sent").where("bytes_sent is not null")
    return (sizes.groupBy(host.alias("host"), day.alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.percentile_approx("bytes_sent", [0.5, 0.95, 0.99], SIZE_ACCURACY).alias("p"))
            .select("host", "day", "requests", *[F.col("p")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))]))
