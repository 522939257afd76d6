"""IPv4 dotted-quad text to a 64-bit number, strict or as a plain fold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four parts of one to three ASCII digits separated by single dots, nothing else.
# ``\z`` (not ``$``) so that a trailing newline does not pass.
DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
# One fold part: an optionally signed run of ASCII digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_number(ip: Column | str) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a valid dotted quad, else null.

    Leading zeros read as decimal (``010.001.002.003`` is ``10.1.2.3``). Spaces,
    signs, missing or extra parts and parts above 255 give null. One regular
    expression checks the shape; the parts are then split out and range-checked
    as integers.
    """
    s = _col(ip)
    parts = F.split(s, r"\.", 4)
    p = [parts.getItem(i).cast("int") for i in range(4)]
    in_range = (p[0] <= 255) & (p[1] <= 255) & (p[2] <= 255) & (p[3] <= 255)
    number = (p[0].cast("bigint") * 16777216 + p[1].cast("bigint") * 65536
              + p[2].cast("bigint") * 256 + p[3].cast("bigint"))
    return F.when(s.rlike(DOTTED_QUAD) & in_range, number).cast("bigint")


def ipv4_fold(ip: Column | str) -> Column:
    """The unvalidated fold: for each dot-separated part, ``acc = acc << 8 | part``.

    Trailing empty parts are dropped first, as JVM ``split`` does. Any number of
    parts is folded and a part above 255 spills into its neighbour, in 64-bit
    two's complement. Null or empty text, and any part that is not an
    optionally signed 64-bit ASCII integer, give null. Text made only of dots
    leaves no part and folds to 0.
    """
    s = _col(ip)
    trimmed = F.regexp_replace(s, r"\.+\z", "")
    parts = F.split(trimmed, r"\.")
    valid = F.forall(parts, lambda p: p.rlike(SIGNED_DIGITS) & p.try_cast("bigint").isNotNull())
    folded = F.aggregate(parts, F.lit(0).cast("bigint"),
                         lambda acc, p: F.shiftleft(acc, 8).bitwiseOR(p.try_cast("bigint")))
    return (F.when(s.isNull() | (s == ""), F.lit(None))
            .when(trimmed == "", F.lit(0))
            .when(valid, folded)).cast("bigint")


def subnet24(ip_number: Column | str) -> Column:
    """The /24 network of a numeric address: its last 8 bits cleared."""
    return F.shiftleft(F.shiftright(_col(ip_number), 8), 8)
