"""Phrase index, resampling and prefix trie against plain computations. All texts and chat turns are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import phrase_index, prefix_trie, resampling

DOCS = "doc_id long, text string, row long, place int, term string, id string, words string"
ITEMS = "item_id long, text string, words string"
WORDS = [a + b for a in ("ka", "lo", "mi", "É", "te") for b in ("n", "r", "st", "vel9")] + ["the"] * 12


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


ITEM_ROWS = [(1, prose(1, 40)), (2, prose(2, 10)), (3, "Short, one!"), (4, prose(1, 40)), (10, "the " * 30), (None, prose(5, 15)), (7, None), (8, " .. "), (9, "solo")]
TEXTS = [prose(1, 40), prose(9, 30) + " " + prose(2, 10).upper().replace("É", "É") + ". " + prose(8, 5), "a short one b", "short", None, "", " -- ",
         "the " * 12, "the " * 9, prose(1, 40)[5:120], prose(5, 15), prose(7, 4000) + " " + " ".join(prose(1, 40).split()[12:25]), "solo solo",
         " ".join(prose(1, 40).split()[:9]), prose(11, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [rows[0], rows[7], (None, TEXTS[0]), (None, None)]
    return spark.createDataFrame([(i, t, 5, 6, "the", "x", "y") for i, t in rows], DOCS).repartition(3).cache()


def contaminated(text, width):
    words, hit, items = plain(text), set(), set()
    for item, item_text in ITEM_ROWS:
        own = plain(item_text)
        n = min(width, len(own))
        for at in range(len(own) - n + 1 if n else 0):
            for begin in range(len(words) - n + 1):
                if words[begin:begin + n] == own[at:at + n]:
                    hit.update(range(begin, begin + n))
                    items.update([] if item is None else [str(item)])
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("width", [10, 3])
def test_contamination_equals_comparing_all_windows(spark, docs, width):
    items = spark.createDataFrame([(*r, "w") for r in [*ITEM_ROWS, ITEM_ROWS[1]]], ITEMS)
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in phrase_index.contamination(docs, items, width).collect())
    expected = Counter()
    for r in docs.select("doc_id", "text").collect():
        n, hit, found = contaminated(r.text, width)
        expected[r.doc_id, n, hit, tuple(found)] += 1
    assert got == expected


def test_contamination_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(*r, "w") for r in ITEM_ROWS], ITEMS)
    assert phrase_index.contamination(docs.limit(0), items).count() == 0
    untouched = phrase_index.contamination(docs, items.limit(0)).collect()
    assert len(untouched) == docs.count() and all(r.n_hit == 0 and r["items"] == [] for r in untouched)


def test_phrases_and_words_close_together(spark):
    docs = spark.createDataFrame([(0, "red fox and a blue bird"), (1, "bird blue one two three four five fox red"), (2, "blue fox red bird")], "doc_id long, text string")
    postings = phrase_index.post_words(docs)
    texts = spark.createDataFrame([(0, ["blue", "bird"]), (1, ["fox", "bird", "blue"])], "text long, words array<string>")
    assert [(r.row == postings.where("id = 0").first().row, r.place) for r in phrase_index.phrase_matches(postings, texts, 10).collect()] == [(True, 4)]
    near = phrase_index.proximity_matches(postings, texts, 4).join(postings.select("row", "id").distinct(), "row")
    assert {(r.id, r.text) for r in near.collect()} == {(0, 0), (1, 0), (2, 0), (0, 1), (2, 1)}


def buckets(text, n=10_000):
    words = plain(text)
    return [zlib.crc32(w.encode()) % n for w in words] + [zlib.crc32(f"{a} {b}".encode()) % n for a, b in zip(words, words[1:])]


def test_buckets_are_those_of_the_spelt_out_features():
    long = "x" * 300 + " " + "é" * 70 + " b " + "y" * 65
    texts = [*TEXTS, long, "a", "a b"]
    found = resampling.text_buckets([(t or "").encode() for t in texts])
    assert [sorted(f.tolist()) for f in found] == [sorted(buckets(t)) for t in texts]


def test_crcs_of_joined_bytes():
    rng = np.random.default_rng(3)
    parts = [rng.bytes(n) for n in (1, 2, 63, 64, 65, 1000, 5)]
    a, b = parts[:-1], parts[1:]
    crcs = [np.array([zlib.crc32(p) for p in side], np.uint32) for side in (a, b)]
    assert resampling.joined_crcs(*crcs, np.array([len(p) for p in b])).tolist() == [zlib.crc32(x + y) for x, y in zip(a, b)]


def test_resampling_draws_the_highest_scores(spark, docs):
    target = spark.createDataFrame([(t,) for t in (prose(1, 40), None, "the the")], "text string")
    got = resampling.resample(docs, target, percent=40).collect()
    assert len(got) == docs.count()
    rows = docs.select("doc_id", "text").collect()
    raw, wanted = Counter(b for r in rows for b in buckets(r.text)), Counter(b for t in (prose(1, 40), "the the") for b in buckets(t))
    s, t = sum(raw.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((raw[b] + 1) * (t + 10_000)))) for b in raw}
    expected = []
    for r in rows:
        own = buckets(r.text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        share = (int(hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        expected.append((r.doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(expected)
    able = sorted(-e[3] for r, e in zip(rows, expected, strict=True) if len(plain(r.text)) >= 20)
    drawn = sorted((r["rank"], -r.score) for r in got if r["rank"] is not None)
    assert [rank for rank, _ in drawn] == list(range(1, len(able) * 40 // 100 + 1))
    assert [score for _, score in drawn] == able[:len(drawn)]


def test_resampling_of_empty_tables(spark, docs):
    target = docs.select("text")
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == docs.count()


def trie(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for k in range(len(conversations[c]) + 1):
            members[conversations[c][:k]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, held in members.items():
        for k in range(len(p) + 1):
            leaves[p[:k]] += not children[p]
            saved[p[:k]] += (len(held) - 1) * len(p[-1][1].split()) if p else 0
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in m if conversations[c] == p).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("shard_size", [3, 4096])
def test_prefix_trie_equals_grouping_all_beginnings(spark, shard_size):
    rng = random.Random(4)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["hi", "hello there", ""])) for _ in range(rng.choice([0, 1, 2, 3, 6]))) for c in range(-3, 40)}
    conversations[50] = tuple(("user", f"turn {k}") for k in range(150))
    conversations[51] = conversations[50][:70]
    rows = [(c, None if k == 0 else k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "belongs to no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, shard string").repartition(4)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(turns, every, shard_size).collect()
    assert {tuple(r) for r in got} == trie(conversations) and len(got) == len({tuple(r) for r in got})
    only_turns = prefix_trie.prefix_trie(turns.where(F.col("conv_id") < 20), shard_size=shard_size)
    assert {tuple(r) for r in only_turns.collect()} == trie({c: t for c, t in conversations.items() if t and c < 20})
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
