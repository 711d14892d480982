"""Lenient parsing of numbers written as text.

Both the history job and the replay producer read ``created_utc`` and ``score`` as text. A
value is trimmed and read as a decimal number with optional sign, fraction and exponent, then
truncated toward zero and kept when it fits a signed 64-bit integer. The syntax is checked with
a pattern first, so Spark-specific spellings (type suffixes, hexadecimal) never parse.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch.functions.text import strip_unicode

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
# Spellings of infinity that a float parser accepts (compared lower-cased).
_INFINITY_WORDS = ["inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]
_TWO_63 = 9223372036854775808.0

MISSING = "missing"
NUMBER = "number"
UNREADABLE = "unreadable"
INFINITE = "infinite"


def _trimmed(c: Column) -> Column:
    return strip_unicode(c)


def is_infinite_text(c: Column) -> Column:
    """True when the text reads as an infinite number (``inf``, ``-Infinity``, ``1e999``)."""
    t = _trimmed(c)
    as_double = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    word = F.lower(t).isin(_INFINITY_WORDS)
    overflow = F.abs(as_double) == F.lit(float("inf"))
    return F.coalesce(word | F.coalesce(overflow, F.lit(False)), F.lit(False))


def parse_integer_text(c: Column) -> Column:
    """Finite decimal text truncated toward zero as ``bigint``; null for anything else
    (null, empty, blank, junk, nan, infinity, out of the 64-bit range)."""
    t = _trimmed(c)
    whole = t.rlike(_INTEGER)  # read exactly: a double would round numbers near the limits
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    fits = (d >= F.lit(-_TWO_63)) & (d < F.lit(_TWO_63))
    return F.when(whole, t.try_cast("bigint")).when(fits, d.cast("bigint"))


def history_time(c: Column) -> Column:
    """Creation time as the history job reads it: empty or unreadable text is null."""
    return parse_integer_text(c)


def lenient_int(c: Column) -> Column:
    """The producer's reading: null or empty gives 0, otherwise as ``parse_integer_text``."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0).cast("bigint")).otherwise(parse_integer_text(c))


def parse_outcome(c: Column) -> Column:
    """Which of four outcomes the producer's reading has: missing, number, unreadable, infinite."""
    return (
        F.when(c.isNull() | (c == F.lit("")), F.lit(MISSING))
        .when(is_infinite_text(c), F.lit(INFINITE))
        .when(parse_integer_text(c).isNotNull(), F.lit(NUMBER))
        .otherwise(F.lit(UNREADABLE))
    )
