"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

# ASCII white space; a word is a run of any other characters.
WORD = r"[^\x20\x09-\x0D]+"
# White space that differs from one single space, so that clean text is left untouched quickly.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Runs of digits, letters a-z and all characters beyond ASCII.
_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder.

    Later uses read the stored rows: they see one result even where the plan
    is not repeatable, survive the loss of executors, and a join of two such
    tables leaves Spark free to split the partitions of a hot key.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def whole_rows(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each row as the struct ``doc`` beside computed ``keys``, so that no column name can clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[k.alias(n) for n, k in keys.items()])


def one_spaced(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words of ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_words(text: Column) -> Column:
    """The words of ``text`` without ASCII punctuation, A-Z lower-cased; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(_PLAIN_WORD), F.lit(0))
