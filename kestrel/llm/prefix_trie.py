"""Prefix trie of conversations, to find what they have in common from the first turn on.

Conversations are dealt to shards by ranges of their ids. In a shard every turn at
a position has a bitmap of the conversations that hold it there. Going down from
the root, the bitmap of a node and those of the turns at the next position are
intersected, which gives its children. Nodes found in several shards are then merged
by a hash of their path, so a beginning that very many conversations share costs
one row for each shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import durable, word_count
from kestrel.operators.joins import bounded_broadcast
from kestrel.operators.ordering import global_positions
from kestrel.session import work_folder
from kestrel.sources.store import materialise

SHARD_CONVERSATIONS = 512
_NODES = ("shard bigint, at int, size int, depth bigint, node binary, parent binary, conv_id bigint, n_convs bigint, "
          "words bigint, ends string")


def shard_nodes(conversations: dict[int, list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The nodes of the trie of ``conversations``, parents before their children.

    A turn is a pair of a key and a number of words. Yields ``(depth, node,
    parent, first conversation, number of conversations, words, conversations
    that end here)``.
    """
    ids = sorted(conversations)
    turns = [conversations[i] for i in ids]
    postings, ended = defaultdict(int), defaultdict(int)
    for i, held in enumerate(turns):
        ended[len(held)] |= 1 << i
        for depth, (key, _) in enumerate(held):
            postings[depth, key] |= 1 << i

    waiting = [((1 << len(ids)) - 1, 0, b"", None, 0)]
    while waiting:
        members, depth, node, parent, words = waiting.pop()
        first = (members & -members).bit_length() - 1
        ends = members & ended[depth]
        yield depth, node, parent, ids[first], members.bit_count(), words, [ids[i] for i in _places(ends)]
        rest = members ^ ends
        while rest:
            key, n = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & postings[depth, key]
            rest ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(node + key, digest_size=16).digest(), node, n))


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _shard_table(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    conversations = {i: [] for i in rows["conv_id"]}
    for conv_id, turn, n in rows.dropna(subset=["place"]).sort_values("place")[["conv_id", "turn", "words"]].itertuples(index=False):
        conversations[conv_id].append((turn, int(n)))
    nodes = list(shard_nodes(conversations))
    size, path = np.ones(len(nodes), np.int32), []
    for at, (depth, *_) in enumerate(nodes):
        for done in path[depth:]:
            size[done] = at - done
        path[depth:] = [at]
    for done in path:
        size[done] = len(nodes) - done
    table = pd.DataFrame(nodes, columns=["depth", "node", "parent", "conv_id", "n_convs", "words", "ends"])
    table["ends"] = [",".join(map(str, ends)) for ends in table["ends"]]
    return table.assign(shard=key[0], at=np.arange(len(nodes), dtype=np.int32), size=size)


def _below(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of ``leaf`` and ``saved`` over each node and all nodes below it in its shard."""
    rows = rows.sort_values("at")
    out = {"node": rows["node"]}
    for name in ("leaf", "saved"):
        so_far = np.concatenate([[0], np.cumsum(rows[name].to_numpy())])
        out[name] = so_far[rows["at"] + rows["size"]] - so_far[rows["at"]]
    return pd.DataFrame(out)


def _end_hashes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ``ends`` of each node. The pieces of a node follow each other."""
    node, digest, done = None, None, []
    for part in parts:
        for next_node, ends in zip(part.column("node").to_pylist(), part.column("ends").to_pylist(), strict=True):
            if next_node == node:
                digest.update(b"," + ends.encode())
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, hashlib.sha256(ends.encode())
        if done:
            yield _hash_batch(done)
            done = []
    if digest:
        yield _hash_batch([(node, digest.hexdigest())])


def _hash_batch(rows: list[tuple]) -> pa.RecordBatch:
    nodes, hashes = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes)], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = SHARD_CONVERSATIONS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    A node stands for the first ``depth`` turns, equal in role and text; the root
    has none. Its members are the conversations that begin so. Returns per node:
    ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, that of the
    node one turn shorter (null for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the nodes without children at or below it; ``saved_tokens``,
    the words that need not be read again when every turn is read once for all
    members, at and below it; ``ends_sha256``, the SHA-256 of the comma-joined
    ascending ids of the conversations that end here.

    Turns are ordered by ``turn``, null first, equal ones by a hash of their
    content, so repeated rows are repeated turns. A null role or text is an
    empty one. ``conversations (conv_id)`` names conversations that may have
    no turns: these end at the root. Turns without ``conv_id`` belong to no
    conversation. An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    keyed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"),
                                                      content.alias("turn"), word_count(text).alias("words"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("number").asc_nulls_first(), "turn")
    placed = durable(keyed.select("conv_id", "turn", "words", F.row_number().over(by_turn).alias("place")))
    named = placed.select("conv_id")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    shard = F.floor((F.col("position") - 1) / shard_size)
    shards = durable(global_positions(named.distinct(), ["conv_id"], "position").select("conv_id", shard.alias("shard")))
    rows = bounded_broadcast(shards).join(placed, "conv_id", "left") if conversations is not None else placed.join(bounded_broadcast(shards), "conv_id")
    local = materialise(rows.groupBy("shard").applyInPandas(_shard_table, _NODES), work_folder(turns.sparkSession, "trie"))

    nodes = durable(local.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("depth").alias("depth"),
                                              F.first("parent").alias("parent"), F.first("words").alias("words")))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = durable(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # A node counts in the shard of its smallest member only; sums below it then add up over the shards.
    own = nodes.select("node", F.col("conv_id").alias("owner"), (F.col("n_children") == 0).cast("long").alias("own_leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved"))
    counted = (local.select("shard", "at", "size", "node", "conv_id").join(own, "node")
               .select("shard", "at", "size", "node", *[F.when(F.col("conv_id") == F.col("owner"), F.col(f"own_{c}")).otherwise(0).alias(c)
                                                        for c in ("leaf", "saved")]))
    below = (counted.groupBy("shard").applyInPandas(_below, "node binary, leaf bigint, saved bigint")
             .groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    pieces = local.where("ends <> ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    ends = pieces.mapInArrow(_end_hashes, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "node").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
