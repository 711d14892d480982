"""Text defaults applied by the replay producer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch import defaults

# Leading/trailing white space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
_STRIP_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, U+001C..U+001F, ...)."""
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def _blank_to(c: Column, default: str) -> Column:
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def default_key(subreddit: Column) -> Column:
    """Null or empty key becomes ``unknown``; the result is then stripped, so a blank key
    becomes the empty string."""
    return strip_unicode(_blank_to(subreddit, defaults.UNKNOWN))


def default_author(author: Column) -> Column:
    """Null or empty author becomes ``unknown``; any other value is kept with its padding."""
    return _blank_to(author, defaults.UNKNOWN)


def default_body(body: Column) -> Column:
    return F.coalesce(body, F.lit(""))


def body_truncate(body: Column, n: int = defaults.BODY_CHARS) -> Column:
    """First ``n`` Unicode code points of the body."""
    return F.substring(body, 1, n)


def partition_key(key: Column, n: int = defaults.PARTITION_KEY_CHARS) -> Column:
    """Routing key: the first ``n`` characters of the normalized key, or ``default``."""
    cut = F.substring(key, 1, n)
    return F.when(cut.isNull() | (cut == F.lit("")), F.lit(defaults.DEFAULT_PARTITION_KEY)).otherwise(cut)


def fold_key(key: Column) -> Column:
    """Key with surrounding white space removed and lower-cased, to group case variants."""
    return F.lower(strip_unicode(key))
