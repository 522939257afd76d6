"""Importance resampling towards a target distribution with hashed word n-grams.

A document's features are its words and pairs of neighbouring words, each put in
a bucket by the CRC of its bytes. Documents whose buckets are commoner in the
target than in the raw corpus weigh more, and a weighted sample without
replacement is drawn from all of them.

Text is scanned with an Aho-Corasick automaton over the distinct words of the
texts at hand, each with a space on either side, which carry their CRC and length.
The CRC of a pair follows from those of its words: a checksum moves past more
bytes by a linear map that depends on their number only. So no pair is ever spelt out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import durable
from kestrel.operators.joins import bounded_broadcast
from kestrel.operators.ordering import global_positions
from kestrel.session import work_folder
from kestrel.sources.store import materialise

BUCKETS = 10_000
PERCENT = 25
LEAST_WORDS = 20
# Text that shares one automaton, which takes up to some fifty times as many bytes.
_SCANNED_BYTES = 4_000_000
_TABLED_LENGTH = 64

# A-Z become a-z; ASCII characters that are neither letters nor digits become spaces.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@lru_cache(maxsize=256)
def _past(length: int) -> np.ndarray:
    """Table ``[4, 256]``: what each byte of a CRC becomes after ``length`` further zero bytes."""
    if length > 1:
        return _moved(_past(length // 2), _past(length - length // 2))
    zero = b"\0" * length
    return np.array([[zlib.crc32(zero, b << 8 * k) ^ zlib.crc32(zero) for b in range(256)] for k in range(4)], np.uint32)


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of ``a + b`` from the CRCs of ``a`` and ``b`` and the byte lengths of ``b``."""
    moved = np.empty_like(first)
    short = lengths <= _TABLED_LENGTH
    tables = _short_tables()
    a, n = first[short], lengths[short]
    moved[short] = tables[n, 0, a & 255] ^ tables[n, 1, a >> 8 & 255] ^ tables[n, 2, a >> 16 & 255] ^ tables[n, 3, a >> 24]
    for length in np.unique(lengths[~short]):
        same = lengths == length
        moved[same] = _moved(first[same], _past(int(length)))
    return moved ^ second


@lru_cache(maxsize=1)
def _short_tables() -> np.ndarray:
    return np.stack([_past(n) for n in range(_TABLED_LENGTH + 1)])


def _scan(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRCs and byte lengths of all words of ``texts`` in a row, and the number of words of each text."""
    plain = [t.translate(_TO_WORDS) for t in texts]
    known = set()
    for text in plain:
        known.update(text.split(b" "))
    known.discard(b"")
    counts = np.zeros(len(texts), np.int64)
    if not known:
        return np.empty(0, np.uint32), np.empty(0, np.int64), counts
    words = ahocorasick.Automaton()
    for word in known:
        words.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    words.make_automaton()
    found = []
    for i, text in enumerate(plain):
        payloads = np.fromiter(map(itemgetter(1), words.iter(f" {text.decode('latin-1')} ")), np.int64)
        counts[i] = len(payloads)
        found.append(payloads)
    payloads = np.concatenate(found)
    return (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32, counts


def text_buckets(texts: list[bytes], n_buckets: int = BUCKETS) -> list[np.ndarray]:
    """Buckets of the words and word pairs of each UTF-8 text, repeats included, in no set order."""
    crcs, lengths, counts = _scan(texts)
    single = crcs % n_buckets
    space = np.uint32(zlib.crc32(b" "))
    spaced = _moved(crcs[:-1], _past(1)) ^ space
    pairs = joined_crcs(spaced, crcs[1:], lengths[1:]) % n_buckets
    ends = np.cumsum(counts)
    return [np.concatenate([single[e - n:e], pairs[e - n:max(e - n, e - 1)]]).astype("<u4") for n, e in zip(counts, ends, strict=True)]


def hashed_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_buckets: int = BUCKETS) -> DataFrame:
    """``(id, n_words, n_features, buckets)`` of every row, written as a table.

    ``buckets`` holds one little-endian number per feature, of two bytes where
    these suffice and else of four. Words are runs of digits, letters and
    characters beyond ASCII, A-Z lower-cased. Null and empty texts have none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    width = _width(n_buckets)

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found = text_buckets(texts, n_buckets)
        n = np.array([len(b) for b in found], np.int64)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array((n + 1) // 2), pa.array(n), pa.array([b.astype(width).tobytes() for b in found], pa.binary())],
            ["id", "n_words", "n_features", "buckets"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            begin, held, texts = 0, 0, []
            for i, text in enumerate(part.column("text")):
                texts.append(text.as_py() or b"")
                held += len(texts[-1])
                if held >= _SCANNED_BYTES or i == part.num_rows - 1:
                    yield rows(part.column("id").slice(begin, i + 1 - begin), texts)
                    begin, held, texts = i + 1, 0, []

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
    hashed = texts.mapInArrow(batches, f"id {kind}, n_words bigint, n_features bigint, buckets binary")
    return materialise(hashed, work_folder(docs.sparkSession, "features"))


def _width(n_buckets: int) -> str:
    return "<u2" if n_buckets <= 1 << 16 else "<u4"


def bucket_counts(features: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many of all ``features`` are in each bucket. Every task sends one number per bucket."""

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for part in parts:
            for buckets in part.column("buckets"):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), _width(n_buckets)), minlength=n_buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    totals = np.zeros(n_buckets, np.int64)
    for bucket, n in features.select("buckets").mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-odds of each bucket, target against raw, each smoothed by one per bucket; rounded down."""
    all_raw, all_target, n = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_raw + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``features`` with ``weight``, the mean gain of each row's features, rounded down; 0 without features."""
    width = _width(len(gains))

    def weighed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [np.frombuffer(b.as_buffer(), width) for b in part.column("buckets")]
            weight = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("id", "n_words", "n_features")], pa.array(weight, pa.int64())],
                                             ["id", "n_words", "n_features", "weight"])

    return features.mapInArrow(weighed, f"id {features.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel value, rounded down, that depends on ``key`` and ``seed`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = 7,
             n_buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Draw ``percent`` percent of ``docs`` so that their words are distributed like those of ``target``.

    Returns every row's ``id_col``, ``n_features``, ``weight``, ``score`` and
    ``rank``. The score is the weight plus Gumbel noise: taking the highest
    scores is a weighted sample without replacement. Texts of fewer than
    ``least_words`` words are never drawn; the share is taken of the others and
    rounded down. Ties go to the smaller id, a null id being the largest; rows
    repeated with one id have one noise. ``rank`` is 1, 2, 3... in the order
    drawn and null for the rest. Without any target words all buckets count as
    equally likely there.
    """
    features = hashed_features(docs, id_col, text_col, n_buckets)
    asked = target.select(F.lit(0).alias("_id"), F.col(f"`{target_text_col}`").alias("_text"))
    gains = bucket_gains(bucket_counts(features, n_buckets), bucket_counts(hashed_features(asked, "_id", "_text", n_buckets), n_buckets))
    scored = durable(_weights(features, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)))
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    able = scored.where(F.col("n_words") >= least_words)
    draws = able.count() * percent // 100
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")]
    drawn = global_positions(able.select("row", "id", "score"), order, "rank").where(F.col("rank") <= draws).select("row", "rank")
    return (scored.join(bounded_broadcast(durable(drawn)), "row", "left")
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))
