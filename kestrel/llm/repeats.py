"""Removal of long passages that repeat anywhere in a corpus, by suffix sorting.

A string of ``size`` bytes is repeated when it also starts at another place, in
the same document or another. Every such string is assigned to one anchor: the
place in it whose short gram has the smallest hash. Equal strings have equal
anchors, so only strings under one anchor must be compared.

Stretches of strings that are equal as a whole need no sorting. For the others,
the suffixes of the stretches under some anchors are sorted in two stages: those
smaller than their successor directly, the rest by scans over the buckets of
first bytes. Neighbours in the sorted order with a common prefix of ``size``
bytes are the repeated strings.

A passage that many documents share has as many different surroundings. The
strings under such an anchor are cut into narrower ranges, over and over if need
be, so that those inside the passage become equal as a whole and those beyond it
have nothing in common any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import durable
from kestrel.operators.joins import bounded_broadcast

SIZE = 400
GRAM = 32
# Stretches sorted together, and the most under one anchor that are not cut first.
SORTED_TOGETHER = 1_500
_CUTS = 8
# Bytes above 0xF4 never occur in UTF-8, so all can move up by one and leave zero as a separator.
_SHIFTED = bytes(min(b + 1, 255) for b in range(256))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes at every position, built by doubling."""
    h, width = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < GRAM:
        h = (h[:-width] * np.uint64(0xD1342543DE82EF95)) ^ (h[width:] >> np.uint64(7)) + h[width:]
        h *= np.uint64(0x9FB21C651E98DF25)
        width *= 2
    return h ^ (h >> np.uint64(29))


def anchors(data: bytes, size: int = SIZE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each anchor, and the first and the number of the string starts assigned to it."""
    if len(data) < size:
        return (np.empty(0, np.int64),) * 3
    grams = _gram_hashes(np.frombuffer(data, np.uint8))
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
    span, n = size - GRAM + 1, len(data) - size + 1
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return place[first], first, np.diff(np.append(first, n))


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, raw: bytes, size: int) -> np.ndarray:
    """The ``wanted`` suffixes of ``text`` in the order of their first ``size`` bytes, with a few more.

    ``text`` ends with its smallest byte. A suffix is small when it precedes its
    successor. Small ones are sorted directly; each other one follows from its
    successor, which stands in an earlier bucket or earlier in the same one.
    """
    change = np.flatnonzero(text[1:] != text[:-1])
    run_end = np.append(change, len(text) - 1)[np.searchsorted(change, np.arange(len(text)))]
    small = text[np.minimum(run_end + 1, len(text) - 1)] > text
    small[-1] = True
    # The successors that the wanted suffixes follow from are needed too, up to the next small one.
    next_small = np.flatnonzero(small)
    until = next_small[np.searchsorted(next_small, np.flatnonzero(wanted))]
    reach = np.zeros(len(text) + 1, np.int64)
    np.add.at(reach, np.flatnonzero(wanted), 1)
    np.add.at(reach, until + 1, -1)
    needed = np.cumsum(reach[:-1]) > 0
    direct = np.array(sorted(np.flatnonzero(small & needed).tolist(), key=lambda i: raw[i:i + size]), np.int64)
    bounds = np.searchsorted(text[direct], np.arange(257))
    follows = needed & ~small
    pending: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for byte in range(256):
        scan, wave = [], np.concatenate(pending[byte]) if pending[byte] else np.empty(0, np.int64)
        while len(wave):
            scan.append(wave)
            before = wave[wave > 0] - 1
            wave = before[follows[before] & (text[before] == byte)]
        scan.append(direct[bounds[byte]:bounds[byte + 1]])
        bucket = np.concatenate(scan)
        before = bucket[bucket > 0] - 1
        before = before[follows[before] & (text[before] > byte)]
        heads = text[before]
        for head in np.unique(heads):
            pending[head].append(before[heads == head])
        done.append(bucket)
    return np.concatenate(done)


def repeated_starts(stretches: list[bytes], counts: list[int], size: int = SIZE) -> list[np.ndarray]:
    """For each stretch, which of its first ``counts`` positions start a string that also starts at another one."""
    raw = b"".join(s.translate(_SHIFTED) + b"\0" for s in stretches)
    text = np.frombuffer(raw, np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(s) + 1 for s in stretches])])
    wanted = np.zeros(len(text), bool)
    for begin, count in zip(begins, counts, strict=False):
        wanted[begin:begin + count] = True
    order = sorted_suffixes(text, wanted, raw, size)
    order = order[wanted[order]]
    a, b = order[:-1], order[1:]
    words = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
    for at in [*range(0, size - 8, 8), size - 8]:
        equal = words[a + at] == words[b + at]
        a, b = a[equal], b[equal]
    found = np.zeros(len(text), bool)
    found[a] = found[b] = True
    return [np.flatnonzero(found[begin:begin + count]) for begin, count in zip(begins, counts, strict=False)]


def merged(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping and touching intervals as one, flat: begin, end, begin, end."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(begins[1:] > reach[:-1]) + 1
    return np.stack([begins[np.append(0, new)], reach[np.append(new - 1, len(reach) - 1)]], axis=1).ravel()


_STRETCH = "text_id bigint, n_bytes bigint, place bigint, first bigint, starts bigint, anchor bigint, content bigint"
_STRETCH_NAMES = [f.split()[0] for f in _STRETCH.split(", ")]


def _stretch_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, len(_STRETCH_NAMES)).T
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], _STRETCH_NAMES)


def _hashed(data: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def _cut(data: bytes, place: int, first: int, starts: int, size: int, width: int) -> Iterator[tuple]:
    """The strings assigned to one anchor, cut where their distance to it is a multiple of ``width``.

    All strings of a cut have a core of bytes in common. Its hash is the anchor
    of the cut: strings that differ there need not be compared.
    """
    nearest, farthest = place - first - starts + 1, place - first
    for k in range(nearest // width, farthest // width + 1):
        begin, end = place - min(farthest, k * width + width - 1), place - max(nearest, k * width)
        core = data[place - k * width:place - k * width - width + 1 + size]
        yield (place, begin, end - begin + 1, _hashed(core, k), _hashed(data[begin:end + size], place - begin))


def _stretches(texts: DataFrame, size: int, width: int) -> DataFrame:
    """One row for every cut of every anchor: all of ``texts (text_id, n_bytes, text)``, or those in their ``listed``."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            listed = part.column("listed").to_pylist() if "listed" in part.schema.names else [None] * part.num_rows
            for text_id, n_bytes, text, chosen in zip(*[part.column(c).to_pylist() for c in ("text_id", "n_bytes", "text")],
                                                      listed, strict=True):
                data = text.encode("utf-8", "surrogatepass")
                if chosen is None:
                    spots = zip(*[x.tolist() for x in anchors(data, size)], strict=True)
                else:
                    spots = [(s["place"], s["first"], s["starts"]) for s in chosen]
                rows += [(text_id, n_bytes, *cut) for spot in spots for cut in _cut(data, *spot, size, width)]
            yield _stretch_batch(rows)

    return texts.mapInArrow(batches, _STRETCH)


def _with_text(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """``texts`` that hold any of ``stretches``, with the list of them."""
    listed = durable(stretches.groupBy("text_id", "n_bytes").agg(
        F.collect_list(F.struct("place", "first", "starts", "anchor")).alias("listed")))
    return texts.join(bounded_broadcast(listed), ["text_id", "n_bytes"]).select("text_id", "n_bytes", "text", "listed")


def _sorted_repeats(texts: DataFrame, stretches: DataFrame, size: int) -> DataFrame:
    """Intervals of repeated strings among ``stretches`` that share an anchor."""
    tasks = max(1, stretches.count() // SORTED_TOGETHER)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text_id, n_bytes, text, listed in zip(*[c.to_pylist() for c in part.columns], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(s["anchor"] % tasks, text_id, n_bytes, s["first"], s["starts"],
                          data[s["first"]:s["first"] + s["starts"] - 1 + size]) for s in listed]
            kinds = [pa.int64()] * 5 + [pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["task", "text_id", "n_bytes", "first", "starts", "bytes"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["text_id", "n_bytes", "first"])  # of texts that come several times
        out = []
        found = repeated_starts(rows["bytes"].tolist(), rows["starts"].tolist(), size)
        for text_id, n_bytes, first, starts in zip(rows["text_id"], rows["n_bytes"], rows["first"], found, strict=True):
            if len(starts):
                spans = merged(first + starts, first + starts + size)
                out += [(text_id, n_bytes, b, e) for b, e in spans.reshape(-1, 2).tolist()]
        return pd.DataFrame(out, columns=["text_id", "n_bytes", "begin", "end"], dtype="int64")

    cut_out = _with_text(texts, stretches).mapInArrow(
        cut, "task bigint, text_id bigint, n_bytes bigint, first bigint, starts bigint, bytes binary")
    return cut_out.groupBy("task").applyInPandas(compare, "text_id bigint, n_bytes bigint, begin bigint, end bigint")


def repeated_spans(texts: DataFrame, size: int = SIZE) -> DataFrame:
    """``(text_id, n_bytes, spans)``: the bytes of each text that repeated strings cover.

    ``spans`` is a flat, ascending list of begins and ends. Texts without
    repeated strings have no row.
    """
    found = []
    width = -(-(size - GRAM + 1) // 2)
    stretches = durable(_stretches(texts, size, width))
    while True:
        place = F.struct("text_id", "n_bytes", "place", "first", "starts")
        contents = durable(stretches.groupBy("anchor", "content")
                           .agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("one")))
        equal = durable(contents.where("times > 1").select("anchor", "content"))
        found.append(stretches.join(equal, ["anchor", "content"], "left_semi").select(
            "text_id", "n_bytes", F.col("first").alias("begin"), (F.col("first") + F.col("starts") - 1 + size).alias("end")))
        if width == 1:
            break
        kinds = durable(contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"))
        several = durable(contents.join(kinds, "anchor").select("anchor", "kinds", "one.*"))
        found.append(_sorted_repeats(texts, several.where(F.col("kinds") <= SORTED_TOGETHER), size))
        crowded = several.where(F.col("kinds") > SORTED_TOGETHER)
        if crowded.isEmpty():
            break
        width = -(-width // _CUTS)
        stretches = durable(_stretches(_with_text(texts, crowded), size, width).dropDuplicates(
            ["text_id", "n_bytes", "first", "anchor"]))
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)

    @F.pandas_udf("array<bigint>")
    def join_up(begins: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([merged(np.asarray(b), np.asarray(e)) for b, e in zip(begins, ends, strict=True)], dtype=object)

    both = F.collect_set(F.struct("begin", "end")).alias("both")
    return (spans.groupBy("text_id", "n_bytes").agg(both)
            .select("text_id", "n_bytes", join_up("both.begin", "both.end").alias("spans")))


def remove_repeats(docs: DataFrame, size: int = SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the bytes that repeated strings cover.

    Returns ``id_col``, ``n_bytes``, ``spans`` (what was removed: begin, end,
    begin, end, in bytes) and ``kept``, the remaining bytes of the UTF-8 text.
    Texts shorter than ``size`` bytes, null and empty ones included, keep
    everything; rows repeated with a longer text lose all of it.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    texts = texts.withColumns({"text_id": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("long")})
    long_texts = texts.where(F.col("n_bytes") >= size).select("text_id", "n_bytes", "text")
    spans = bounded_broadcast(durable(repeated_spans(long_texts, size)))

    @F.pandas_udf("binary")
    def rest(text: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for t, spans_of in zip(text, removed, strict=True):
            data = t.encode("utf-8", "surrogatepass")
            edges = [0, *(spans_of if spans_of is not None else ()), len(data)]
            out.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pd.Series(out, dtype=object)

    none = F.array().cast("array<bigint>")
    return texts.join(spans, ["text_id", "n_bytes"], "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("spans", none).alias("spans"), rest("text", "spans").alias("kept"))
