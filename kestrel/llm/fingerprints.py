"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes cuts a text into chunks where its value
ends in ones, so an edit moves only the cuts near it. Every chunk gives one
character. Repetitive texts have such places nowhere or in every line, so the
length of a chunk has bounds on both sides; every part of a text then counts. A fingerprint has two signatures, for a block size that suits the
text's length and for twice that size, so texts of somewhat different length
can still be compared.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
SIGNATURE_CHARS = 64
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``WINDOW`` bytes at every position."""
    rolled = np.zeros(len(data), np.uint32)
    for back in range(min(WINDOW, len(data))):
        rolled[back:] += (data[:len(data) - back] + np.uint32(1)) * np.uint32(pow(0x01000193, back + 1, 1 << 32))
    return (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(8)


def _signature(data: bytes, rolled: np.ndarray, block: int) -> str:
    """One character for each chunk; chunks are a quarter to twice ``block`` long, only the last may be shorter."""
    cuts = (np.flatnonzero(rolled % block == block - 1) + 1).tolist()
    begin, found = 0, []
    while begin < len(data):
        at = bisect_left(cuts, begin + block // 4)
        end = min(cuts[at] if at < len(cuts) else len(data), begin + 2 * block)
        found.append(_ALPHABET[zlib.crc32(data[begin:end]) & 63])
        begin = end
    return "".join(found)


def text_fingerprint(text: str | None) -> str:
    """``block:signature:signature of twice the block``; null counts as empty.

    The block size is the smallest power of two, 4 at least, of which
    ``SIGNATURE_CHARS`` cover the text. It depends on the length alone, so that
    texts of like length can always be compared.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    block = 4
    while block * SIGNATURE_CHARS < len(data):
        block *= 2
    rolled = _rolling(np.frombuffer(data, np.uint8).astype(np.uint32))
    return f"{block}:{_signature(data, rolled, block)}:{_signature(data, rolled, 2 * block)}"


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column."""

    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t) for t in texts], dtype=object)

    return printed(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: one minus the edit distance by the longer signature.

    Signatures are compared where their block sizes agree; fingerprints whose
    block sizes differ by more than a factor of two have likeness 0, equal ones 1.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    block_x, block_y = x[0].cast("bigint"), y[0].cast("bigint")

    def alike(s: Column, t: Column) -> Column:
        return 1 - F.levenshtein(s, t) / F.greatest(F.length(s), F.length(t), F.lit(1))

    return (F.when(a == b, 1.0)
            .when(block_x == block_y, F.greatest(alike(x[1], y[1]), alike(x[2], y[2])))
            .when(block_x == 2 * block_y, alike(x[1], y[2]))
            .when(2 * block_x == block_y, alike(x[2], y[1]))
            .otherwise(0.0))
