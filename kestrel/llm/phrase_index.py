"""Benchmark decontamination with a positional inverted index.

Every occurrence of a word is posted with its document and its place. A phrase
is found by taking the postings of its rarest word, shifting them to where the
phrase would begin, and intersecting them with the shifted postings of its next
rarest words. Only the few places left are compared word by word. All steps are
DataFrame operations; the index is divided by document, so a word that occurs
everywhere spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import durable, plain_words
from kestrel.operators.joins import bounded_broadcast
from kestrel.session import work_folder
from kestrel.sources.store import materialise

WINDOW_WORDS = 10


def post_words(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of ``docs``: one row ``(row, id, n_words, place, term)`` per word, written as a table.

    ``row`` numbers the documents, so repeated and null ids stay apart. With
    ``terms (term)`` only these words are posted. The first row of a document is
    always there, with a null ``term`` if it posts nothing: null and empty texts
    have such a row with a null ``place``.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"),
                        plain_words(F.col(f"`{text_col}`")).alias("words"))
    posted = texts.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer("words").alias("place", "term"))
    if terms is not None:
        wanted = bounded_broadcast(durable(terms.select(F.col("term").alias("wanted")).distinct()))
        posted = (posted.join(wanted, F.col("term") == F.col("wanted"), "left")
                  .where("wanted is not null or place is null or place = 0")
                  .select("row", "id", "n_words", "place", F.col("wanted").alias("term")))
    return materialise(posted, work_folder(docs.sparkSession, "postings"))


def _ranked_words(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """``(text, n, at, term, seen)``: the words of ``texts (text, words)`` with their number of postings."""
    words = texts.select("text", F.size("words").alias("n"), F.posexplode("words").alias("at", "term"))
    seen = durable(postings.where("term is not null").groupBy("term").agg(F.count(F.lit(1)).alias("seen"))
                   .join(bounded_broadcast(words.select("term").distinct()), "term", "left_semi"))
    return durable(words.join(bounded_broadcast(seen), "term", "left")
                   .select("text", "n", "at", "term", F.coalesce("seen", F.lit(0)).alias("seen")))


def phrase_matches(postings: DataFrame, texts: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Where documents repeat at least ``width`` words in a row of a text, or all of a shorter text.

    ``texts`` has a unique number ``text`` and an array ``words``; texts without
    words match nothing. Returns ``(row, text, at, place, length)``: the words
    of the text from ``at`` on stand in the document from ``place`` on, as many
    as match. With ``width`` at least as long as the texts, only whole texts match.
    """
    words = _ranked_words(postings, texts)
    window = Window.partitionBy("text").orderBy("at").rowsBetween(0, width - 1)
    by_rarity = F.array_sort(F.collect_list(F.struct("seen", "at", "term")).over(window))
    probes = durable(words.withColumn("rare", by_rarity).where("at = 0 or at <= n - " + str(width))
                     .select("text", F.get("rare", F.lit(0)).alias("a"), F.coalesce(F.get("rare", F.lit(1)), F.get("rare", F.lit(0))).alias("b"))
                     .where("a.seen > 0 and b.seen > 0").distinct())

    # Postings of the rarest word, shifted to the beginning of the text, and where its next rarest word has to be.
    rarest = probes.select("text", F.col("a.at").alias("a_at"), F.col("a.term").alias("term"),
                           F.col("b.at").alias("b_at"), F.col("b.term").alias("b_term"))
    shift = (F.col("place") - F.col("a_at")).alias("shift")
    expected = durable(postings.select("row", "place", "term").join(bounded_broadcast(rarest), "term")
                       .select("row", "text", shift, (F.col("place") - F.col("a_at") + F.col("b_at")).alias("place"), F.col("b_term").alias("term")))
    second = postings.select("row", "place", "term").join(bounded_broadcast(probes.select("b.term").distinct()), "term", "left_semi")
    places = durable(second.join(bounded_broadcast(expected), ["row", "place", "term"]).select("row", "text", "shift").distinct())

    # The other words, in the documents that are left.
    due = places.join(bounded_broadcast(words), "text").select("row", "text", "shift", "n", "at", "term", (F.col("shift") + F.col("at")).alias("place"))
    near = postings.select("row", "place", "term").join(bounded_broadcast(places.select("row").distinct()), "row", "left_semi")
    met = near.join(bounded_broadcast(durable(due)), ["row", "place", "term"])
    aligned = ["row", "text", "shift"]
    run = F.col("at") - F.row_number().over(Window.partitionBy(*aligned).orderBy("at"))
    return (met.withColumn("run", run).groupBy(*aligned, "n", "run")
            .agg(F.min("at").alias("at"), F.min("place").alias("place"), F.count(F.lit(1)).cast("int").alias("length"))
            .where(F.col("length") >= F.least(F.col("n"), F.lit(width))).select("row", "text", "at", "place", "length"))


def proximity_matches(postings: DataFrame, texts: DataFrame, within: int = 20) -> DataFrame:
    """Where documents have all words of a text close together, in any order.

    Returns ``(row, text, place)`` for every place of the text's rarest word
    that has each of its other words at most ``within`` words away. ``texts``
    is as in :func:`phrase_matches`.
    """
    terms = _ranked_words(postings, texts).groupBy("text", "term").agg(F.first("seen").alias("seen"))
    by_text = Window.partitionBy("text")
    terms = durable(terms.withColumns({"first": F.min(F.struct("seen", "term")).over(by_text)["term"],
                                       "n_terms": F.count(F.lit(1)).over(by_text)}))
    found = postings.select("row", "place", "term")
    centre = found.join(bounded_broadcast(terms.where("term = first").select("text", "term", "n_terms")), "term")
    # Places are cut into slots of the allowed distance, so a partner is in the same slot or in one beside it.
    slot = F.floor(F.col("place") / within)
    centre = centre.select("row", "text", "n_terms", F.col("place").alias("centre"), F.explode(F.sequence(slot - 1, slot + 1)).alias("slot"))
    others = (found.join(bounded_broadcast(terms.where("term <> first").select("text", "term")), "term")
              .join(bounded_broadcast(durable(centre.select("row").distinct())), "row", "left_semi")
              .select("row", "text", "term", "place", slot.alias("slot")))
    close = (centre.join(others, ["row", "text", "slot"], "left")
             .groupBy("row", "text", "centre", "n_terms", "term")
             .agg(F.min(F.abs(F.col("place") - F.col("centre"))).alias("distance")))
    return (close.groupBy("row", "text", "centre", "n_terms").agg(F.count_if(F.col("distance") <= within).alias("met"))
            .where("met = n_terms - 1").select("row", "text", F.col("centre").alias("place")))


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with what it shares with test ``items``.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside a stretch of at
    least ``width`` words that an item has too, or inside a whole shorter item)
    and ``items``, the sorted ids of those items as text. Words are runs of
    letters and digits, A-Z lower-cased. Null and empty texts have no words and
    match nothing. Items with equal words are searched for once, and each of
    their ids is returned; an item without an id marks words, but is not listed.
    """
    asked = durable(items.select(F.col(f"`{item_col}`").cast("string").alias("item"), plain_words(F.col(f"`{item_text_col}`")).alias("words"))
                    .where(F.size("words") > 0))
    texts = durable(asked.select("words").distinct()).withColumn("text", F.monotonically_increasing_id())
    ids = durable(asked.join(texts, "words").where("item is not null").select("text", "item").distinct())

    postings = post_words(docs, texts.select(F.explode("words").alias("term")), id_col, text_col)
    matches = durable(phrase_matches(postings, texts, width))
    hit = (matches.select("row", "place", "length").distinct()
           .select("row", F.explode(F.expr("sequence(place, place + length - 1)")).alias("word")).distinct()
           .groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    named = (matches.select("row", "text").distinct().join(bounded_broadcast(ids), "text")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = durable(hit.join(named, "row", "left"))
    every = postings.where("place is null or place = 0").select("row", "id", "n_words")
    return every.join(bounded_broadcast(found), "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
