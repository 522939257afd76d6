"""Near-duplicate groups by an exact Jaccard join on word shingles.

A document is the set of its distinct five-word shingles, and two documents
link when their sets have a Jaccard similarity of at least the threshold.

Prefix filter: sort the tokens of all sets by one global order. Two sets that
link must then share tokens among the first few of each. This holds for every
order, so a document or pair that fails under any one of several orders is out
before anything is verified. The orders are two independent hash orders, which
need no statistics of the corpus, and at last the order by rarity, which
the few documents left can afford and which sets aside common passages.

Large groups: only the groups are wanted, not all pairs in them. Documents are
first verified against the most typical holder of each prefix token; after
that only pairs across the groups found so far remain to be verified. No link
that could join two groups is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import durable, whole_rows
from kestrel.llm.components import connected_components
from kestrel.operators.joins import bounded_broadcast

WIDTH = 5
PERCENT = 80
_KNOWN_WORDS = 50_000


class _WordHashes(dict):
    """Hashes of words, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The distinct shingles of ``text`` as ascending 64-bit hashes.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than ``width`` is one shingle of all its words; without words
    the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    take = min(width, len(ids))
    rolled = np.full(len(ids) - take + 1, take, np.uint64)
    for i in range(take):
        rolled = _mixed(rolled + ids[i:len(ids) - take + 1 + i])
    return np.unique(rolled)


def _needed(n, percent: int):
    """Tokens that a set of ``n`` shares at least with any set it links to."""
    return (n * percent + 99) // 100


def _depth(n, share: int):
    """Common tokens looked for in a prefix, as a part of the set's size."""
    return n // share + 1


def _prefix_rows(rows: list[tuple], percent: int, share: int) -> dict[str, list]:
    """Prefix tokens of the sets of one batch, met within the batch as far as possible.

    A token that several sets of the batch hold is known to be shared: it
    counts as a hit for each of them and goes on once, without a set. Tokens of
    one set go on with it. So a token that many documents hold makes a row for
    each batch, not for each document. Copies of a set add nothing.
    """
    first: dict[int, int] = {}
    for i, (set_id, _, _) in enumerate(rows):
        first.setdefault(set_id, i)
    owners = [i for i in first.values() if len(rows[i][2])]
    prefixes = [rows[i][2][:len(rows[i][2]) - _needed(len(rows[i][2]), percent) + _depth(len(rows[i][2]), share)]
                for i in owners]
    hits, single, told = [0] * len(rows), [None] * len(rows), [None] * len(rows)
    if owners:
        tokens = np.concatenate(prefixes)
        owner = np.repeat(np.arange(len(owners)), [len(p) for p in prefixes])
        _, at, where, times = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
        shared = times[where] > 1
        leads = np.zeros(len(tokens), bool)
        leads[at] = True
        counts = np.bincount(owner[shared], minlength=len(owners))
        ends = np.cumsum([len(p) for p in prefixes])
        for k, i in enumerate(owners):
            span = slice(ends[k] - len(prefixes[k]), ends[k])
            hits[i] = int(counts[k])
            single[i] = tokens[span][~shared[span]].view(np.int64)
            told[i] = tokens[span][shared[span] & leads[span]].view(np.int64)
    return {"hits": hits, "single": single, "told": told, "owner": [single[i] is not None for i in range(len(rows))]}


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


_OUTLINE = ("id {id}, n_shingles bigint, set_id bigint, hits int, single array<bigint>, told array<bigint>, "
            "owner boolean")


def _outlines(docs: DataFrame, width: int, percent: int, share: int) -> DataFrame:
    """Size, set identity and prefix tokens of every row of ``docs (id, text)``."""
    kind = docs.schema["id"].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text in part.column("text"):
                tokens = shingle_set(text.as_py(), width)
                rows.append((_set_id(tokens), len(tokens), tokens))
            found = _prefix_rows(rows, percent, share)
            long_lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[0] for r in rows], pa.int64()),
                 pa.array(found["hits"], pa.int32()), pa.array(found["single"], long_lists),
                 pa.array(found["told"], long_lists), pa.array(found["owner"], pa.bool_())],
                ["id", "n_shingles", "set_id", "hits", "single", "told", "owner"])

    return docs.mapInArrow(batches, _OUTLINE.format(id=kind))


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(set_id, tokens)`` of every row of ``docs (text)`` that has words."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [s for text in part.column("text") if len(s := shingle_set(text.as_py(), width))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "tokens"])

    return docs.mapInArrow(batches, "set_id bigint, tokens array<bigint>")


def _one_of_each(sets: DataFrame) -> DataFrame:
    """``sets`` without copies of a set. Only row numbers are compared and sent around, not the tokens."""
    rows = durable(sets).withColumn("row", F.monotonically_increasing_id())
    first = durable(rows.groupBy("set_id").agg(F.min("row").alias("row")).select("row"))
    return rows.join(bounded_broadcast(first), "row", "left_semi").drop("row")


def _sql_needed(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / 100)


def _hash_order_survivors(outlines: DataFrame, percent: int, share: int) -> DataFrame:
    """Sets of which enough prefix tokens occur in another set's prefix.

    A partner has at least ``percent`` of the set's size, so the depth that
    both prefixes guarantee is at least the depth of that smaller size.
    """
    owners = outlines.where("owner")
    # Tokens known to be shared carry set 0. With the same filters on both uses and an inner join, Spark moves the
    # tokens once and reads them twice.
    tokens = (owners.select(F.explode("single").alias("token"), "set_id")
              .unionByName(owners.select(F.explode("told").alias("token"), F.lit(0).cast("bigint").alias("set_id")))
              .where("token is not null and set_id is not null").repartition("token"))
    shared = tokens.groupBy("token").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).where("lo < hi or lo = 0")
    met = tokens.join(shared, "token").groupBy("set_id").agg(F.count(F.lit(1)).alias("hits"))
    own = owners.groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.count(F.lit(1)).alias("rows"),
                                       F.sum("hits").alias("local"), F.min("id").alias("id"))
    least = F.floor(_sql_needed(F.col("n"), percent) / share) + 1
    return (own.join(met, "set_id", "left")
            .where((F.col("local") + F.coalesce("hits", F.lit(0))) >= least * F.col("rows"))
            .select("set_id", "n", "id"))


def _second_order_survivors(sets: DataFrame, percent: int, share: int) -> DataFrame:
    """The same test among the sets left, under another order and with longer prefixes."""
    order = F.transform("tokens", lambda t: F.struct(F.xxhash64(t).alias("rank"), t.alias("token")))
    n = F.size("tokens")
    length = (n - _sql_needed(n, percent) + F.floor(n / share) + 1).cast("int")
    tokens = (sets.select("set_id", F.explode(F.slice(F.array_sort(order), F.lit(1), length)["token"]).alias("token"))
              .where("token is not null and set_id is not null").repartition("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("token")
    met = tokens.join(shared, "token").groupBy("set_id").agg(F.count(F.lit(1)).alias("hits"))
    least = F.floor(_sql_needed(n, percent) / share) + 1
    enough = (sets.select("set_id", least.alias("least")).join(met, "set_id").where("hits >= least").select("set_id"))
    return sets.join(bounded_broadcast(durable(enough)), "set_id", "left_semi")


def _rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(token, set_id, n, lone, place)``: prefix tokens in order of rarity that other sets hold too.

    ``lone`` is the number of the set's tokens that no other set holds. They
    come first in this order; a set with more of them than it may miss is out.
    ``place`` counts the set's tokens before this one.
    """
    tokens = (sets.select("set_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
              .repartition("token"))
    common = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = F.sort_array(F.collect_list(F.struct("sets", "token")))
    held = tokens.join(common, "token").groupBy("set_id", "n").agg(ranked.alias("ranked"))
    lone = F.col("n") - F.size("ranked")
    left = (F.col("n") - _sql_needed(F.col("n"), percent) + 1 - lone).cast("int")
    return (held.withColumns({"lone": lone, "left": left}).where("left > 0")
            .select("set_id", "n", "lone", F.posexplode(F.slice("ranked", F.lit(1), F.col("left"))["token"]).alias("at", "token"))
            .withColumn("place", F.col("lone") + F.col("at")).drop("at"))


def _may_link(n_a: Column, missed_a: Column, n_b: Column, missed_b: Column, percent: int) -> Column:
    """Whether two sets can reach the threshold when that many tokens of each are not in the other."""
    most = F.least(n_a - missed_a, n_b - missed_b)
    return most * (100 + percent) >= (n_a + n_b) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that link.

    The stored tokens stand in hash order, so their prefixes are compared
    before the whole sets. Only sets that occur in pairs are moved.
    """
    left = (sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("tokens_a"))
            .join(bounded_broadcast(pairs), "a"))
    right = (sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tokens_b"))
             .join(bounded_broadcast(durable(pairs.select("b").distinct())), "b", "left_semi"))

    def prefix(tokens: Column) -> Column:
        n = F.size(tokens)
        return F.slice(tokens, F.lit(1), (n - _sql_needed(n, percent) + 1).cast("int"))

    a, b = F.col("tokens_a"), F.col("tokens_b")
    common = F.size(F.array_intersect(a, b))
    return (left.join(right, "b")
            .where(F.arrays_overlap(prefix(a), prefix(b)))
            .where(common * 100 >= (F.size(a) + F.size(b) - common) * percent)
            .select("a", "b"))


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of the sets that link to others."""
    postings = durable(_rare_prefixes(sets, percent))
    typical = F.min(F.struct((F.col("lone") / F.col("n")).alias("odd"), F.col("set_id").alias("hub"),
                             F.col("n").alias("hub_n"), F.col("lone").alias("hub_lone")))
    hubs = durable(postings.groupBy("token").agg(typical.alias("_hub")).select("token", "_hub.*"))
    to_hub = (postings.join(hubs, "token").where("set_id <> hub")
              .where(_may_link(F.col("n"), F.col("lone"), F.col("hub_n"), F.col("hub_lone"), percent))
              .select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct())
    tried = durable(to_hub)
    links = durable(_verified(tried, sets, percent))
    found = connected_components(links)

    group = F.coalesce("component", "set_id")
    member = durable(postings.join(found, postings.set_id == found.node, "left")
                     .select("token", "set_id", "n", "place", group.alias("group")))
    hub_group = (hubs.join(found, hubs.hub == found.node, "left")
                 .select("token", F.coalesce("component", "hub").alias("hub_group")))
    # Only rows outside the group of their token's hub can join groups, so that group is never paired with itself.
    others = durable(member.join(hub_group, "token").where("group <> hub_group").drop("hub_group"))
    # At the first token that two sets have in common, all tokens before it are missing in the other set. Two sets that
    # both miss more than a certain share cannot link, so such rows are never paired: look-alikes just below the
    # threshold have only them in common.
    early = F.col("place") * (100 + percent) <= F.col("n") * (100 - percent)

    def paired(left: DataFrame, right: DataFrame) -> DataFrame:
        x, y = left.alias("x"), right.alias("y")
        return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group"))
                       & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), percent))
                .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")))

    across = (paired(others.where(early), member).union(paired(others.where(~early), member.where(early)))
              .distinct().join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"))
    more = durable(_verified(durable(across), sets, percent))
    return found if more.isEmpty() else connected_components(links.union(more))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                     percent: int = PERCENT) -> DataFrame:
    """Every row with the size of its shingle set and its near-duplicate group.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id
    that can be reached over links. Two rows link when ``100 * common >=
    percent * union`` of their sets. Null and empty texts, and texts of white
    space, have an empty set and link with nothing. Repeated rows are returned
    as often as they come and share a group. Rows without an id take part; a
    group without any id has a null ``component_id``.

    Shingles and sets are identified by 64-bit hashes.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    outlines = durable(_outlines(texts, width, percent, share=20))
    survivors = durable(_hash_order_survivors(outlines, percent, share=20))

    wanted = bounded_broadcast(survivors.select(F.col("id").alias("wanted")).distinct())
    again = texts.join(wanted, texts.id.eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = _full_sets(again, width).join(bounded_broadcast(survivors.select("set_id")), "set_id", "left_semi")
    left = durable(_second_order_survivors(_one_of_each(sets), percent, share=5))
    found = _linked_sets(left, percent)

    owners = (outlines.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
              .join(found, F.col("set_id") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    owners = durable(owners)
    smallest = durable(owners.groupBy("component").agg(F.min("id").alias("component_id")))
    groups = durable(owners.join(smallest, "component").select("set_id", "component_id"))
    return (outlines.select("id", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    All columns stay. Ids are expected to be unique; rows that share the
    smallest id of a group all stay, and rows without an id always stay.
    """
    groups = near_copy_groups(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    rows = whole_rows(docs, id=F.col(f"`{id_col}`"))
    return rows.join(bounded_broadcast(durable(dropped)), "id", "left_anti").select("doc.*")
