"""Column functions and operators against plain-Python versions on many generated inputs,
including odd white space, signs, Unicode digits and empty parts."""

import random
from collections import Counter

import pytest

from kestrel.functions.ipv4 import ipv4_fold, ipv4_to_number
from kestrel.functions.payload import parse_int32
from kestrel.operators.aggregate import word_count

# Pieces of made-up text (digits, dots, signs, odd white space, full-width and accented letters)
# that the generated test inputs are built from.
ALPHABET = ["0", "1", "2", "5", "9", ".", ".", " ", "+", "-", "a", "\t", "\n", "\r", " ", "２", "25", "255",
            "256", "010", "x", "é", "é", ",", "", "\x00"]


def random_texts(seed, n, max_parts=9):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, max_parts))) for _ in range(n)] + [None]


def py_ipv4(s):
    if s is None:
        return None
    parts = s.split(".")
    if len(parts) != 4:
        return None
    out = 0
    for p in parts:
        if not (1 <= len(p) <= 3 and all("0" <= c <= "9" for c in p)) or int(p) > 255:
            return None
        out = out * 256 + int(p)
    return out


def py_fold(s):
    if s is None or s == "":
        return None
    parts = s.split(".")
    while parts and parts[-1] == "":
        parts.pop()
    acc = 0
    for p in parts:
        body = p[1:] if p[:1] in "+-" else p
        if not body or not all("0" <= c <= "9" for c in body):
            return None
        v = int(p)
        if not -(1 << 63) <= v < (1 << 63):
            return None
        acc = ((acc << 8) | (v & 0xFFFFFFFFFFFFFFFF)) & 0xFFFFFFFFFFFFFFFF
    return acc - (1 << 64) if acc >= 1 << 63 else acc


def py_int32(s):
    if s is None:
        return None
    t = s
    while t and ord(t[0]) <= 32:
        t = t[1:]
    while t and ord(t[-1]) <= 32:
        t = t[:-1]
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(t)
    return v if -(1 << 31) <= v < (1 << 31) else None


@pytest.mark.parametrize("seed", [1, 2])
def test_text_functions_match_python(spark, seed):
    texts = random_texts(seed, 3000)
    quads = [".".join(random.Random(seed + i).choice(["0", "1", "010", "255", "256", "7", "", " 1", "+1", "1000"])
                      for _ in range(random.Random(i).randint(3, 5))) for i in range(1000)]
    values = texts + quads
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", ipv4_to_number("v").alias("a"), ipv4_fold("v").alias("b"),
                    parse_int32("v").alias("c")).collect()
    for r in got:
        assert (r.a, r.b, r.c) == (py_ipv4(r.v), py_fold(r.v), py_int32(r.v)), repr(r.v)


def test_word_count_independent_of_partitioning(spark):
    texts = [t for t in random_texts(5, 2000, 20) if t is not None]
    expected = Counter(w for t in texts for w in t.split(" ") if w)
    for n in (1, 3, 11):
        df = spark.createDataFrame([(t,) for t in texts], "line string").repartition(n)
        assert {r.word: r.n for r in word_count(df).collect()} == dict(expected)
