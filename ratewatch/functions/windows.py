"""Epoch-aligned tumbling windows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch import defaults

_TWO_63 = 9223372036854775808.0


def window_floor(epoch: Column, window_s=defaults.WINDOW_S) -> Column:
    """``floor(epoch / window_s) * window_s``, rounding toward minus infinity; null when the
    start does not fit a signed 64-bit integer. ``window_s`` may be a number or a column."""
    ws = window_s if isinstance(window_s, Column) else F.lit(int(window_s))
    whole = F.floor(epoch)
    fits = (whole.cast("double") >= F.lit(-_TWO_63)) & (whole.cast("double") < F.lit(_TWO_63))
    exact = F.when(fits, whole.cast("bigint"))
    return F.try_subtract(exact, F.pmod(exact, F.nullif(ws.cast("bigint"), F.lit(0))))
