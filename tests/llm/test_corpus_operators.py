"""Corpus operators against plain computations, over small texts made up for the tests."""

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import exact_copies, fingerprints, mixing, near_copies, packing, quality, repeats, revisits, token_counts, url_filters
from kestrel.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "r", "st", "vel", "ma", "dio")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    words = base.split()
    near = [" ".join([*words[:k * 7], "edit", *words[k * 7 + 1:]]) for k in range(1, 9)]
    texts = [base, *near, base, base.replace(" ", "\n\t "), None, "", " \n", "one two", "ONE two", "one two three four five",
             prose(2, 300), prose(3, 3000), prose(4, 40) + " " + base, "é" * 500, "a" * 900, prose(5, 90), prose(5, 90)]
    out = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return [*out, out[2], out[11], (None, prose(6, 50), None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies(docs, rows, nothing):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(spaced(text), []).append(i)
    got = exact_copies.mark_exact_copies(docs, columns=["text"]).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = groups[spaced(r.doc.text)]
        assert r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(spaced(r.text) for r in left.collect()) == sorted(groups)
    assert exact_copies.mark_exact_copies(nothing).count() == 0


def test_clashing_column_names_survive(docs):
    clashing = docs.withColumns({"keep_id": F.lit(7), "_id": F.lit("x"), "kept": F.lit(False), "id": F.lit(1), "tokens": F.lit(2)})
    for kept in (exact_copies.drop_exact_copies(clashing), near_copies.drop_near_copies(clashing), mixing.mixed_documents(clashing)):
        assert kept.columns == clashing.columns
        assert {(r.keep_id, r.kept) for r in kept.collect()} == {(7, False)}


def shingles(text):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return sets, group


def test_near_copies_match_all_pairs(docs, rows, nothing):
    sets, group = expected_groups([r[1] for r in rows])
    smallest = {}
    for (i, *_), g in zip(rows, group, strict=True):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    want = sorted(((i, len(s), smallest.get(g) if s else i) for (i, *_), s, g in zip(rows, sets, group, strict=True)), key=str)
    got = near_copies.near_copy_groups(docs)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert near_copies.near_copy_groups(nothing).count() == 0


def test_near_copies_in_a_large_family(spark):
    """Many edits of one text, of which only some link to each other, and a passage that unrelated texts share."""
    rng, base, passage = random.Random(3), prose(7, 130).split(), prose(8, 60)
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(("x", "y", "z"))
        texts.append(" ".join(words))
    texts += [f"{passage} {prose(100 + i, rng.randrange(5, 60))}" for i in range(150)]
    _, group = expected_groups(texts)
    got = near_copies.near_copy_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def without_repeats(texts, size):
    """What is left of each text without the strings of ``size`` bytes that start at two places or more."""
    data, seen, left = [(t or "").encode() for t in texts], {}, []
    for d in data:
        for i in range(len(d) - size + 1):
            seen[d[i:i + size]] = seen.get(d[i:i + size], 0) + 1
    for d in data:
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                covered[i:i + size] = True
        left.append(np.frombuffer(d, np.uint8)[~covered].tobytes())
    return left


def test_repeated_passages(docs, rows, nothing):
    size = 96
    want = [(i, len((t or "").encode()), rest) for (i, t, *_), rest in zip(rows, without_repeats([r[1] for r in rows], size), strict=True)]
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs, size).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(nothing).count() == 0


def test_passages_under_crowded_anchors(spark, monkeypatch):
    """More surroundings of one passage than are sorted together, so that ranges are cut again."""
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", 5)
    passage = prose(9, 40)
    texts = [f"{prose(200 + i, 40)} {passage} {prose(300 + i, 40)}" for i in range(30)]
    cut = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 96)
    assert {r.doc_id: bytes(r.kept) for r in cut.collect()} == dict(enumerate(without_repeats(texts, 96)))


def test_mix_meets_its_targets(spark, nothing):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(1, 40), rng.random()) for i in range(3000)]
    rows += [(None, "d", None, None), (5, "a", 0, -1.0)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "id long, source string, size long, quality double")).collect()
    total = {}
    for r in mix:
        s = total.setdefault(r.source, [r.source_size, r.target, 0])
        s[2] += r.copies * r.size
        assert 0 <= r.copies <= 2
    assert len(mix) == len(rows)
    assert sum(t for _, t, _ in total.values()) == pytest.approx(1.5 * sum(s for s, _, _ in total.values()))
    for size, target, taken in total.values():
        assert target <= 2 * size and abs(taken - target) <= 40
    open_sources = {s: t / w for (s, w) in (("a", 5), ("b", 2), ("c", 1), (None, 2)) if (t := total[s][1]) < 2 * total[s][0]}
    assert max(open_sources.values()) == pytest.approx(min(open_sources.values()))
    assert mixing.mixed_documents(nothing).count() == 0


def test_better_documents_are_taken_first(spark):
    rows = [(i, "a", 10, 1.0 if i % 2 else 0.1) for i in range(2000)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "id long, source string, size long, quality double"), share=0.5)
    taken = mix.where("copies > 0").select((F.col("id") % 2).alias("good")).groupBy("good").count().collect()
    counts = {r.good: r["count"] for r in taken}
    assert counts[1] > 4 * counts[0]


def test_packing_keeps_every_token_in_place(docs, rows, nothing):
    path, capacity = packing.default_tokenizer(), 256
    pieces = packing.token_pieces(docs, path, capacity, with_ids=True)
    packed = packing.pack_pieces(pieces, capacity, island_pieces=20).collect()
    tokenizer = packing.Tokenizer.from_file(path)
    want = sorted(str([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for _, t, *_ in rows)
    by_doc, sequences = {}, {}
    for r in packed:
        assert r.length == len(r.ids) <= capacity
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    unique = [i for i, *_ in rows if i is not None and [r[0] for r in rows].count(i) == 1]
    for i in unique:
        assert str([t for _, ids in sorted(by_doc[i]) for t in ids]) in want
    for places in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert packing.pack_pieces(packing.token_pieces(nothing, path)).count() == 0


def test_search_packs_no_worse_than_best_fit():
    rng = random.Random(2)
    lengths = [rng.choice((34, 33, 21, 47, 12, 55)) for _ in range(400)]
    falling = sorted(range(400), key=lambda i: -lengths[i])
    bins = packing.pack(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(400))
    assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
    assert len(bins) <= len(packing._best_fit([], falling, lengths, 100))
    assert bins == packing.pack(lengths, 100) and packing.pack([], 100) == []


def test_search_keeps_or_betters_an_earlier_solution():
    lengths = [50, 30, 20, 45, 35, 20, 40, 40, 20]
    perfect = [[0, 1, 2], [3, 4, 5], [6, 7, 8]]
    assert len(packing.pack(lengths, 100, elite=perfect)) == 3
    assert len(packing.pack(lengths, 100, elite=[[i] for i in range(9)])) <= 4


def test_open_bins_migrate_between_islands(spark):
    rng = random.Random(4)
    lengths = [rng.choice((610, 340, 330, 270, 150, 90, 7)) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack_pieces(pieces, 1000, island_pieces=60).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == list(enumerate(lengths))
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1000
    apart = sum(len(packing.pack(lengths[k::50], 1000)) for k in range(50))
    assert len(sequences) <= 1.01 * len(packing.pack(lengths, 1000)) < apart


def test_pieces_that_never_share_a_sequence(spark):
    pieces = spark.range(300).selectExpr("id as doc_id", "600 + id as length")
    assert packing.pack_pieces(pieces, 1000, island_pieces=30).select("sequence_id").distinct().count() == 300


def test_quality_model_on_rows_not_learnt_from(spark, docs, nothing):
    def text(i):
        return prose(i, 60) + "." if i % 3 else prose(i, 60).upper().replace(" ", "!! ")

    made = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_quality_model(made, labels)
    scored = made.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).where("doc_id >= 400").collect()
    assert all((r.s >= 0.7) == (r.doc_id % 3 > 0) for r in scored)
    assert docs.select(quality.quality_score(model, F.col("text")).alias("s")).where("s between 0 and 1").count() == docs.count()
    untaught = quality.train_quality_model(nothing, labels)
    assert made.select(quality.quality_score(untaught, F.col("text")).alias("s")).where("abs(s - 0.5) < 1e-9").count() == 600


def test_pairs_of_figures_are_learnt():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_token_counts_match_a_plain_search(spark, docs, rows, nothing):
    pieces = token_counts.read_pieces(token_counts.default_pieces())

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[b][0] + pieces[word[b:end]], best[b][1] + 1) for b in range(end) if word[b:end] in pieces]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    short = [(i, t) for i, t, *_ in rows if len(t or "") < 800]
    got = {(r.doc_id, r.n_words, r.n_tokens) for r in token_counts.count_tokens(
        spark.createDataFrame(short, "doc_id long, text string"), token_counts.default_pieces()).collect()}
    assert got == {(i, len((t or "").encode().split()), sum(count(b" " + w) for w in (t or "").encode().split())) for i, t in short}
    assert token_counts.count_tokens(nothing, token_counts.default_pieces()).count() == 0


def test_long_words_count_as_in_the_trie(monkeypatch):
    pieces = token_counts.read_pieces(token_counts.default_pieces())
    word = prose(21, 400).replace(" ", "").encode()
    once = token_counts.TokenTrie(pieces)
    assert len(word) > token_counts.MAX_KEPT_BYTES and once[word] > 1 and not once
    monkeypatch.setattr(token_counts, "MAX_KEPT_BYTES", len(word))
    kept = token_counts.TokenTrie(pieces)
    assert kept[word] == once[word] and word in kept


def test_url_rules_and_classifier(spark):
    urls = ["http://a.NET/x", "http://a.net", "https://b.example.net/en/1?q", "http://example.com/de/", "http://org/fr/1", "junk", None, "",
            "http://cheappills.example.com/en/1", "http://www.casino-win.example.com/", "http://blog.library.example.com/en/5#a/b"]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")],
                                  "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, rules).collect()}
    assert got == {
        0: ("a.net", "/x", "net/", "block"), 1: ("a.net", "", None, "allow"), 2: ("b.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.com", "/de/", "example.com/de/", "block"), 4: ("org", "/fr/1", "org/fr/", "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("cheappills.example.com", "/en/1", None, "block"),
        9: ("www.casino-win.example.com", "/", None, "block"), 10: ("blog.library.example.com", "/en/5", None, "allow")}
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_every_address_of_a_host_teaches_the_classifier(spark):
    """``zorbly`` is a made-up word that only the later paths of one busy host show beside an unwanted word."""
    urls = ["http://zorbly.example.com/", "http://zorblyzorbly.example.com/", "http://plain.example.com/"]
    urls += ["http://busy.example.com/a"] + [f"http://busy.example.com/{p}/{i}" for i in range(40) for p in ("casino/zorbly", "plain/page")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(3)] == ["block", "block", "allow"]


def test_fingerprints(spark):
    text = prose(11, 900)
    words = text.split()
    edited = " ".join([*words[:400], "something", "new", *words[402:]])
    repeated = [line * (14_000 // len(line)) for line in ("the same line again\n", "one more line\n")]
    rows = [(t, t[:7000] + prose(13, 1500)[:7000], 0.3, 0.7) for t in repeated]
    rows += [(text, text, 1.0, 1.0), (text, edited, 0.8, 0.999), (text, prose(12, 900), 0.0, 0.35), (None, "", 1.0, 1.0),
            (text, "short", 0.0, 0.0), (text, text + " " + text, 0.3, 0.7), ("a" * 100_000, "b", 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "a string, b string, lo double, hi double")
    found = frame.withColumn("l", fingerprints.likeness(fingerprints.fingerprint("a"), fingerprints.fingerprint("b"))).collect()
    assert all(r.lo <= r.l <= r.hi for r in found), [(r.lo, r.l, r.hi) for r in found]


def test_revisits(spark):
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload string"
    day = "2024-01-0{} 00:00:00"
    data = [(1, "HTTP://Site.org:80", 1, 200, {"ETag": '"a"', "Content-Type": "text/html", "X": "1"}, "first"),
            (2, "http://site.org/#top", 2, 304, {"etag": 'W/"a"', "Content-Type": "none", "x": "2"}, None),
            (3, "http://site.org/", 3, 200, {"ETag": '"b"'}, "second"), (4, "http://site.org/", 4, 304, {"ETag": '"a"'}, None),
            (5, "http://site.org/", 5, 304, None, None), (6, "http://other.org/", 5, 304, {}, None), (7, None, 5, 304, {}, None),
            (8, "http://site.org/", None, 304, {}, None), (9, "http://site.org/", 1, 304, {}, None), (0, "http://site.org/", 1, 304, {}, None)]
    data += [(100 + i, "http://busy.org/", 6, 200 if i == 0 else 304, {}, "busy" if i == 0 else None) for i in range(300)]
    frame = (spark.createDataFrame([(i, u, None if d is None else day.format(d), s, h, p) for i, u, d, s, h, p in data],
                                   schema.replace("timestamp", "string")).withColumn("captured_at", F.col("captured_at").cast("timestamp")))
    got = {r.record_id: r for r in revisits.resolve_revisits(frame, ranges=7).collect()}
    assert {i: (r.refers_to, r.payload) for i, r in got.items() if i < 100} == {
        0: (None, None), 1: (None, "first"), 2: (1, "first"), 3: (None, "second"), 4: (None, None), 5: (3, "second"), 6: (None, None),
        7: (None, None), 8: (None, None), 9: (1, "first")}
    assert got[2].headers == {"etag": 'W/"a"', "content-type": "text/html", "x": "2"}
    assert all(got[100 + i].refers_to == 100 and got[100 + i].payload == "busy" for i in range(1, 300))
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    import corpus_pipeline

    texts = [(i, prose(i, 60 + i % 7), "en", f"s{i % 3}", 0) for i in range(60)] + [(60, prose(1, 61), "en", "s1", 0)]
    spark.createDataFrame(texts, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert 60 not in {r.doc_id for r in packed.collect()}
    end, text_of = np.array([1], "<u4").tobytes(), {i: t for i, t, *_ in texts}
    for r in packed.collect():
        assert np.array(r.ids, "<u4").tobytes() == packing.token_ids(text_of[r.doc_id], packing.default_tokenizer()) + end
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert hashlib.sha256(b"").hexdigest() not in {r.text for r in docs.collect()}


def test_names_of_any_length_are_split():
    long = "donaudampfschifffahrtsgesellschaft"
    counts = {"the": 50, long: 10, "blog": 20}
    assert url_filters.split_name(f"the{long}blog", counts, 100) == ["the", long, "blog"]
    assert url_filters.split_name("zzqblog", counts, 100) == ["zzq", "blog"]
    assert url_filters.split_name("q" * 3000, counts, 100) == ["q" * 3000]


def test_prose_of_every_script_weighs_alike(spark):
    texts = ["plain words in a row", "простые слова подряд", "普通的文字", "НЕ! 12", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.prose_weight(F.col("text")).alias("w")).collect()
    assert [round(r.w, 2) for r in rows] == [1, 1, 1, 0.17, 0.05, 1]


def test_many_look_alikes_below_the_threshold_are_not_paired(spark):
    template = prose(21, 200).split()
    rows = [(i, " ".join([*template, *(f"own{i}x{k}" for k in range(30))])) for i in range(3000)]
    rows += [(5000, rows[7][1] + " more"), (5001, rows[2999][1] + " other")]
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    joined = {r.doc_id: r.component_id for r in groups.where("doc_id <> component_id").collect()}
    assert joined == {5000: 7, 5001: 2999}


def test_plain_words_skip_the_full_tokenizer_only_where_it_changes_nothing(tmp_path):
    path = packing.default_tokenizer()
    known, asked = packing._WordTokens(path), []
    full = known.tokenizer

    class Asked:
        def encode(self, text, **options):
            asked.append(text)
            return full.encode(text, **options)

    known.tokenizer = Asked()
    for word in ("plain", "caf\u00e9", "x7"):
        assert known[word.encode()] == np.array(full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    assert asked == ["caf\u00e9", "x7"]
    # A token of letters that was added to the vocabulary is found inside words too, by the full tokenizer alone.
    full.add_tokens(["lai"])
    full.save(str(tmp_path / "added.json"))
    want = np.array(full.encode("plain", add_special_tokens=False).ids, "<u4").tobytes()
    assert packing.token_ids("plain", str(tmp_path / "added.json")) == want


def test_token_ids_equal_those_of_the_whole_text(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN_WORDS", 20)  # so that words are forgotten and met again
    monkeypatch.setattr(packing, "_loaded", {})
    path = packing.default_tokenizer()
    tokenizer = packing.Tokenizer.from_file(path)
    for text in (prose(8, 400), prose(9, 90).title() + ", END. Don't. ÉCOLE, École. 12, ... ΣΑΣ İ K", "ab.,\n\tAB., ab..", ""):
        want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert packing.token_ids(text, path) == want
