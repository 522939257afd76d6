"""Word splitting and string helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The only separator: the space character U+0020. Tabs, no-break spaces and
# carriage returns stay inside words.
WORD_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str, drop_empty: bool = True) -> Column:
    """Array of the tokens of ``text`` split on U+0020.

    Empty tokens (from doubled, leading or trailing spaces) are dropped by
    default. With ``drop_empty=False`` the tokens follow the JVM ``String.split``
    rule, for matching outputs of JVM jobs: inner and leading empty tokens are kept,
    trailing ones dropped, ``''`` gives ``['']`` and an all-space string gives
    ``[]``. A null text gives an empty array.
    """
    t = _col(text)
    if drop_empty:
        return F.coalesce(F.filter(F.split(t, WORD_SEPARATOR), lambda w: w != ""),
                          F.array().cast("array<string>"))
    trimmed = F.regexp_replace(t, r" +\z", "")
    return (F.when(t.isNull(), F.array().cast("array<string>"))
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, WORD_SEPARATOR)))


def text_or_null(c: Column | str) -> Column:
    """The value as text, with null written as ``null`` as JVM string concatenation does."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def jvm_concat(*parts: Column | str) -> Column:
    """Concatenate values the way JVM ``+`` on strings does: null becomes ``null``."""
    return F.concat(*[text_or_null(p) for p in parts])


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points; a decomposed accent counts on its own."""
    return F.char_length(_col(text))


def utf8_length(text: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(text))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """``text`` in Unicode normal form C, for which Spark has no function of its own."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")
