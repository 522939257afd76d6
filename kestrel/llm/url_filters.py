"""URL filters: host rules first, a naive Bayes classifier for the rest.

Host and path are cut into words. Names written without separators, such as
``cheappills``, are split by the most probable sequence of words under a
unigram model (Viterbi). A multinomial naive Bayes model over these words tells
unwanted addresses from others. Both are learnt from every distinct address and
stay tables, so neither the vocabulary nor the addresses have to fit one machine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import durable
from kestrel.operators.joins import bounded_broadcast

# Words that mark gambling, adult, pill, spam and advertising hosts; addresses that hold one are the examples to learn from.
UNWANTED = ("adult", "ads", "bets", "betting", "casino", "dating", "escort", "gambling", "jackpot", "lottery", "nude",
            "payday", "pills", "poker", "popup", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx")
# Common words of ordinary host names and paths, so that names can be split before any was seen.
ORDINARY = ("about", "archive", "blog", "books", "city", "club", "data", "forum", "game",
            "games", "health", "home", "house", "info", "library", "life", "live", "local", "mail", "market", "media",
            "music", "news", "online", "open", "page", "photo", "school", "science", "search", "shop", "site", "sport",
            "store", "super", "tech", "the", "times", "travel", "video", "web", "wiki", "world")

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_NAME = r"[\p{L}\p{Nl}\p{No}]+"
# Words are looked up by so many first letters.
_KEY_LETTERS = 24
# Examples that each listed word stands for, so that a few addresses do not outweigh the lists.
_LISTED = 20


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


@dataclass
class UrlModel:
    """Tables ``words (word, n)`` for splitting names, ``total`` of their counts, and ``weights (token, weight)`` of the classifier."""

    words: DataFrame
    total: int
    weights: DataFrame

    def odds(self, addresses: DataFrame) -> DataFrame:
        """``(host, path, odds)``: log-odds that an address is unwanted. Words never seen in training say nothing."""
        tokens = _address_tokens(addresses, self.words, self.total).select("host", "path", F.explode("tokens").alias("token"))
        return tokens.join(bounded_broadcast(self.weights), "token").groupBy("host", "path").agg(F.sum("weight").alias("odds"))


def _names(text: Column) -> Column:
    """Runs of letters in ``text``; digits and punctuation only separate them."""
    return F.regexp_extract_all(text, F.lit(_NAME), F.lit(0))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """``name`` as its most probable words; an unknown word costs more the longer it is."""
    lengths = {len(word) for word in counts}
    best, back = [0.0], [0]
    unknown, since = -math.inf, 0  # the best split with an unknown word at its end, and where that word begins
    for end in range(1, len(name) + 1):
        unknown, since = max((unknown, since), (best[-1] - math.log(total), end - 1))
        unknown -= 2.5
        known = [(best[end - n] - math.log(total / counts[word]), end - n)
                 for n in lengths if n <= end and (word := name[end - n:end]) in counts]
        score, begin = max([(unknown, since), *known])
        best.append(score)
        back.append(begin)
    found, end = [], len(name)
    while end:
        found.append(name[back[end]:end])
        end = back[end]
    return found[::-1]


def _address_tokens(addresses: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """``(host, path, tokens)``: the words of each of the distinct ``addresses``; those without letters are left out.

    Every distinct name is split once, by the counts of the words found in it.
    """
    named = addresses.select("host", "path", F.explode(_names(F.concat_ws(" ", "host", F.lower("path")))).alias("name"))
    inside = F.expr(f"""array_distinct(flatten(transform(sequence(1, length(name)), b -> transform(
        sequence(1, least({_KEY_LETTERS}, length(name) - b + 1)), n -> substring(name, b, n)))))""")
    keyed = words.select("word", "n", F.substring("word", 1, _KEY_LETTERS).alias("key"))
    parts = named.select("name").distinct().select("name", F.explode(inside).alias("part"))
    known = (parts.join(bounded_broadcast(keyed), (F.col("part") == F.col("key")) & F.col("name").contains(F.col("word")), "left").groupBy("name")
             .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known")))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([split_name(name, dict(zip(w, n, strict=True)), total)
                          for name, w, n in zip(names, words, counts, strict=True)], dtype=object)

    tokens = durable(known.select("name", split("name", "known.word", "known.n").alias("tokens")))
    return (named.join(bounded_broadcast(tokens), "name").groupBy("host", "path")
            .agg(F.flatten(F.collect_list("tokens")).alias("tokens")))


def train_url_model(addresses: DataFrame) -> UrlModel:
    """Model from all distinct ``addresses (host, path)``.

    Hyphenated host names and paths show how owners separate words, and so
    give the word counts. Addresses that hold a word of ``UNWANTED`` are the
    unwanted class, the others the ordinary one. Both classes are taken to be
    equally likely: the share of unwanted hosts in a crawl says little about the
    address at hand.
    """
    listed = addresses.sparkSession.createDataFrame(
        [(w, _LISTED, 0) for w in UNWANTED] + [(w, 0, _LISTED) for w in ORDINARY], "token string, bad int, good int").coalesce(1)
    hyphenated = F.filter(F.split("host", r"\."), lambda label: label.contains("-"))
    apart = F.array_join(F.concat(hyphenated, F.array(F.lower("path"))), " ")
    shown = addresses.select(F.explode(_names(apart)).alias("word"))
    words = durable(shown.unionAll(listed.select("token")).groupBy("word").agg((10 * F.count("*")).alias("n")))
    total = words.agg(F.sum("n")).first()[0] + 1

    bad = F.arrays_overlap("tokens", F.array(*map(F.lit, UNWANTED))).cast("int")
    examples = (_address_tokens(addresses, words, total).select(bad.alias("bad"), F.explode("tokens").alias("token"))
                .select("token", "bad", (1 - F.col("bad")).alias("good")))
    seen = durable(examples.unionAll(listed).groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    known, all_bad, all_good = seen.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    weight = F.log((F.col("bad") + 1) / (all_bad + known)) - F.log((F.col("good") + 1) / (all_good + known))
    # Decimals add up to the same sum in any order.
    return UrlModel(words, total, seen.select("token", weight.cast("decimal(20,12)").alias("weight")))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: the rules of each host and of the domains above it, longest first."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cut = F.instr("rule", "/")
    parts = rules.select(F.substring("rule", F.lit(1), cut - 1).alias("domain"),
                         F.expr("substring(rule, instr(rule, '/'))").alias("path"), "rule", "verdict")
    entry = F.struct(F.length("rule").alias("length"), "rule", "path", "verdict")
    return (hosts.select("host", F.explode(above).alias("domain")).join(bounded_broadcast(parts), "domain")
            .groupBy("host").agg(F.sort_array(F.collect_list(entry), asc=False).alias("rules")))


def judge_urls(pages: DataFrame, rules: DataFrame, model: UrlModel | None = None, url_col: str = "url",
               id_col: str = "page_id") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules (rule, verdict)`` are written ``host/path``. A rule fits its host
    and all hosts below it when the address's path starts with the rule's path;
    the longest fitting rule decides. Other addresses are blocked when the model,
    trained on these pages unless given, finds unwanted more likely than not. A
    null address or one without ``://`` has an empty host and path and is allowed.
    """
    url = F.col(f"`{url_col}`")
    rows = pages.select(F.col(f"`{id_col}`").alias("_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    addresses = durable(rows.select("host", "path").distinct())
    odds = durable((model or train_url_model(addresses)).odds(addresses))
    by_host = bounded_broadcast(durable(_rules_by_host(addresses.select("host").distinct(), rules)))
    fitting = F.element_at(F.filter("rules", lambda r: F.col("path").startswith(r["path"])), 1)
    return (rows.join(bounded_broadcast(odds), ["host", "path"], "left").join(by_host, "host", "left")
            .withColumn("_rule", F.when(F.exists("rules", lambda r: F.col("path").startswith(r["path"])), fitting))
            .select(F.col("_id").alias(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("odds") > 0, "block").otherwise("allow")).alias("verdict")))
