"""Validation of integer message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends, as JVM ``String.trim`` does: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# An optional sign and ASCII digits only: full-width digits, hex, fractions are not numbers.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(text: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def parse_int32(text: Column | str) -> Column:
    """The 32-bit integer written in ``text``, or null when it is not one.

    Valid text, after trimming characters at or below U+0020, is an optional
    ``+`` or ``-`` and ASCII digits within the signed 32-bit range. Leading zeros
    are allowed.
    """
    t = trim_control(text)
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("int"))


def is_canonical_bigint(text: Column | str) -> Column:
    """True when ``text`` is the decimal text of a non-negative bigint with no sign,
    leading zero or space (``0`` itself is canonical)."""
    t = _col(text)
    return t.rlike(r"^(0|[1-9][0-9]*)\z") & t.try_cast("bigint").isNotNull()
