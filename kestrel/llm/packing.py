"""Packing tokenised documents into training sequences by a grouping genetic algorithm.

A solution is a set of bins. Crossover copies well-filled bins of one solution
whole into another, removes the bins that now hold a document twice, and puts
their other documents back where they fit best. Documents are dealt to islands,
each small enough for one task; in an island several populations evolve apart
and pass their best solution on to each other. Between islands, the under-filled
bins of each island's best solution migrate: they meet those of other islands
and take part in the search there, so room left over all islands is used too.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.common import durable
from kestrel.operators.joins import bounded_broadcast
from kestrel.session import work_folder
from kestrel.sources.store import materialise

SEQUENCE_TOKENS = 4096
ISLAND_PIECES = 5_000
_KNOWN_WORDS = 200_000
_BATCH_TOKENS = 250_000
# Bins with less room than this part of a sequence are not searched again.
_SLIVER = 64


class _WordTokens(dict):
    """Token ids of words as little-endian 32-bit values, kept for the words seen lately.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in a row. ``folds_case`` tells that it lower-cases A-Z itself,
    ``keeps_letters`` that words of unaccented letters reach its model as they are.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.earlier: dict[bytes, bytes] = {}
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        letters = ascii_lowercase if self.folds_case else ascii_letters
        normal = normalizer.normalize_str(letters) if normalizer else letters
        cutter, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        self.keeps_letters = (normal == letters and not any(token.content.isalpha() for token in added)
                              and (cutter is None or [part for part, _ in cutter.pre_tokenize_str(letters)] == [letters]))
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]  # punctuation is split off words anyway
        if len(self) >= _KNOWN_WORDS:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.pop(word, None)
        if ids is None:
            text = word.decode("utf-8", "surrogatepass")
            if self.keeps_letters and word.isalpha():
                numbers = [token.id for token in self.model.tokenize(text)]  # a third of the time of a full call
            else:
                numbers = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(numbers, "<u4").tobytes()
        self[word] = ids
        return ids


_loaded: dict[str, _WordTokens] = {}


def _words_of(path: str) -> _WordTokens:
    if path not in _loaded:
        _loaded[path] = _WordTokens(path)
    return _loaded[path]


def token_ids(text: str | None, tokenizer_path: str) -> bytes:
    """Ids of ``text`` as little-endian 32-bit values, by a word-level tokenizer that drops white space."""
    known, data = _words_of(tokenizer_path), (text or "").encode("utf-8", "surrogatepass")
    return b"".join(map(known.__getitem__, (data.lower() if known.folds_case else data).split()))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenised documents, those longer than ``capacity`` cut into pieces.

    Returns ``id_col, piece, start, length, ids_crc32`` and, with ``with_ids``,
    ``ids``. Every document ends with ``end_id``, so null and empty texts give
    one piece of one token. Only the last piece may be shorter than ``capacity``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def batch(keys: pa.Array, at: list[int], rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        numbers = np.array(rows, np.int64).reshape(-1, 4)
        columns = [keys.take(pa.array(at, pa.int64())), pa.array(numbers[:, 0].astype(np.int32)),
                   *[pa.array(numbers[:, c]) for c in (1, 2, 3)]]
        names = ["id", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            columns.append(pa.array(ids, pa.list_(pa.int64())))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at, rows, ids, held = [], [], [], 0
            for i, text in enumerate(part.column("text")):
                data = token_ids(text.as_py(), tokenizer_path) + end
                for k, begin in enumerate(range(0, len(data), 4 * capacity)):
                    piece = data[begin:begin + 4 * capacity]
                    at.append(i)
                    rows.append((k, begin // 4, len(piece) // 4, zlib.crc32(piece)))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<u4").astype(np.int64))
                        held += len(piece) // 4
                        if held >= _BATCH_TOKENS:
                            yield batch(part.column("id"), at, rows, ids)
                            at, rows, ids, held = [], [], [], 0
            yield batch(part.column("id"), at, rows, ids)

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(batches, schema).withColumnRenamed("id", id_col)


Bins = list[list[int]]


def _best_fit(bins: Bins, items: list[int], lengths: list[int], capacity: int) -> Bins:
    """``bins`` with ``items`` added in their order, each to the fullest bin that has room."""
    bins = list(bins)
    room = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    copied = set()
    for item in items:
        at = bisect_left(room, (lengths[item], -1))
        if at == len(room):
            bins.append([item])
            left, k = capacity - lengths[item], len(bins) - 1
            copied.add(k)
        else:
            free, k = room.pop(at)
            if k not in copied:
                bins[k] = list(bins[k])
                copied.add(k)
            bins[k].append(item)
            left = free - lengths[item]
        if left:
            insort(room, (left, k))
    return bins


def _crossover(target: Bins, donor: Bins, lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """``target`` with a share of the fullest bins of ``donor`` put in whole."""
    fullest = sorted(donor, key=lambda b: -sum(lengths[i] for i in b))[:max(1, len(donor) // 2)]
    given = [b for b, take in zip(fullest, rng.random(len(fullest)) < 0.5, strict=True) if take]
    doubled = {i for b in given for i in b}
    kept, displaced = list(given), []
    for b in target:
        if doubled.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in doubled]
    return _best_fit(kept, sorted(displaced, key=lambda i: (-lengths[i], i)), lengths, capacity)


def _cost(bins: Bins, lengths: list[int]) -> tuple[int, float]:
    """Number of bins; of equal numbers, the solution with the fuller full bins is better."""
    return len(bins), -float(sum(sum(lengths[i] for i in b) ** 2 for b in bins))


def pack(lengths: list[int], capacity: int, seed: int = 0, islands: int = 3, population: int = 3,
         epochs: int = 3, crossovers: int = 4, elite: Bins | None = None) -> Bins:
    """Indices of ``lengths`` in as few bins of ``capacity`` as the search finds.

    The search starts from best-fit orders and from ``elite``, a solution found
    before, and stops early at the lower bound. It never returns more bins than
    ``elite`` has. The same input always gives the same bins.
    """
    if not lengths:
        return []
    rng = np.random.default_rng(seed)
    bound = -(-sum(lengths) // capacity)
    falling = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    first = _best_fit([], falling, lengths, capacity)
    best = min([first, elite] if elite else [first], key=lambda b: _cost(b, lengths))
    if len(best) == bound:
        return best

    def start() -> Bins:
        blurred = np.array(lengths) * rng.uniform(0.8, 1.2, len(lengths))
        return _best_fit([], np.argsort(-blurred, kind="stable").tolist(), lengths, capacity)

    groups = [[best, *(start() for _ in range(population - 1))] for _ in range(islands)]
    if elite:
        groups[-1][-1] = first if best is elite else elite
    costs = [[_cost(b, lengths) for b in g] for g in groups]

    def settle(k: int, child: Bins) -> None:
        cost, worst = _cost(child, lengths), max(range(population), key=lambda i: costs[k][i])
        if cost < costs[k][worst] and cost not in costs[k]:
            groups[k][worst], costs[k][worst] = child, cost

    for _ in range(epochs):
        for k, group in enumerate(groups):
            for _ in range(crossovers):
                a, b = rng.choice(population, 2, replace=False)
                settle(k, _crossover(group[a], group[b], lengths, capacity, rng))
        elites = [g[min(range(population), key=lambda i, c=c: c[i])] for g, c in zip(groups, costs, strict=True)]
        for k, elite in enumerate(elites):
            settle((k + 1) % islands, elite)
        best = min(elites, key=lambda b: _cost(b, lengths))
        if len(best) == bound:
            break
    return best


def _pack_islands(dealt: DataFrame, capacity: int) -> DataFrame:
    """Places of the rows ``_row, length, sequence_id`` of every ``_island``, each island packed by one task.

    Rows that share a ``sequence_id`` come as a bin of an earlier solution. ``_open``
    marks the bins that have room left for more than a sliver.
    """

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        earlier = [b.tolist() for b in rows.groupby("sequence_id").indices.values()]
        bins = pack(rows["length"].tolist(), capacity, seed=int(key[0]), elite=earlier or None)
        rows = rows.iloc[[i for b in bins for i in b]]
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        by_bin = rows["length"].groupby(number)
        return pd.DataFrame({"_row": rows["_row"], "length": rows["length"], "sequence_id": (int(key[0]) << 32) + number,
                             "offset": by_bin.cumsum() - rows["length"],
                             "_open": capacity - by_bin.transform("sum") > capacity // _SLIVER})

    return durable(dealt.groupBy("_island").applyInPandas(
        packed, "_row bigint, length bigint, sequence_id bigint, offset bigint, _open boolean"))


def _places(rows: DataFrame, capacity: int, island_pieces: int) -> DataFrame:
    """``_row, sequence_id, offset`` for rows of ``_row, length``, packed in islands that pass on their open bins.

    Whole bins move, to fewer islands each time, until one island has seen all that
    are left or moving them saves no bin. An island keeps few open bins as a rule, so
    what moves is a small part of the rows and shrinks each time.
    """
    islands, first_island, moved, placed = max(1, round(rows.count() / island_pieces)), 0, None, []
    dealt_by, rows = "_row", rows.withColumn("sequence_id", F.lit(None).cast("long"))
    while True:
        island = F.pmod(F.xxhash64(dealt_by), F.lit(islands)) + first_island
        found = _pack_islands(rows.withColumn("_island", island), capacity)
        first_of_bin = F.col("offset") == 0
        left, bins, open_bins = found.agg(
            F.count_if("_open"), F.count_if(first_of_bin), F.count_if(first_of_bin & F.col("_open"))).first()
        if islands == 1 or left == 0 or bins == moved:
            return reduce(DataFrame.unionByName, [*placed, found]).select("_row", "sequence_id", "offset")
        placed.append(found.where("not _open"))
        first_island, islands, moved = first_island + islands, max(1, round(left / island_pieces)), open_bins
        dealt_by, rows = "sequence_id", found.where("_open").select("_row", "length", "sequence_id")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` says how many tokens each takes.

    No sequence holds more than ``capacity`` tokens and its pieces follow each
    other without gaps. A piece as long as a sequence is one by itself. The
    others are dealt at random to islands of about ``island_pieces`` rows, so
    neither repeated rows nor the size of the table make a large task. Islands get
    row numbers and lengths only; other columns, such as the token ids, are joined
    to the places found. An empty table gives no rows.
    """
    numbered = materialise(pieces.withColumn("_row", F.monotonically_increasing_id()), work_folder(pieces.sparkSession, "pieces"))
    full = numbered.where(F.col("length") >= capacity).select(
        *pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = numbered.where(F.col("length") < capacity)
    places = _places(rest.select("_row", "length"), capacity, island_pieces)
    return full.unionByName(rest.join(bounded_broadcast(places), "_row").select(*full.columns))


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
