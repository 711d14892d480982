"""Ordered split of the export by file position into a history and a live slice.

With ``n`` rows the first ``floor(n * ratio)`` rows in ``seq`` order (the product taken in double
precision) are history and the rest are live. Only the ``seq`` column is shuffled to find the
last history position; the slices are then plain ``seq`` filters, pushed into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.operators.ordinal import nth_value, value_stats

HISTORY = "history"
LIVE = "live"


@dataclass(frozen=True)
class SplitPoint:
    total_rows: int
    history_rows: int
    last_history_seq: int | None  # None when the history slice is empty

    @property
    def live_rows(self) -> int:
        return self.total_rows - self.history_rows


def check_ratio(ratio: float) -> float:
    """The split ratio as a float, which must lie in [0, 1]."""
    ratio = float(ratio)
    if not (0.0 <= ratio <= 1.0):
        raise ValueError(f"split ratio must lie in [0, 1], got {ratio}")
    return ratio


def split_point(comments: DataFrame, ratio: float = defaults.SPLIT_RATIO, order: str = "seq") -> SplitPoint:
    """Count the rows and find the last history position; empty input is an error."""
    ratio = check_ratio(ratio)
    stats = value_stats(comments, order)
    total = stats[0]
    if total == 0:
        raise ValueError("cannot split an empty export")
    cut = int(total * ratio)
    last = nth_value(comments, order, cut, stats=stats) if cut > 0 else None
    return SplitPoint(total, cut, last)


def is_history(point: SplitPoint, order: str = "seq") -> Column:
    """Whether a row belongs to the history slice."""
    if point.last_history_seq is None:
        return F.lit(False)
    return F.col(order) <= F.lit(point.last_history_seq)


def history_slice(comments: DataFrame, point: SplitPoint, order: str = "seq") -> DataFrame:
    """The history rows (a ``seq`` filter that reaches the scan)."""
    return comments.where(is_history(point, order))


def live_slice(comments: DataFrame, point: SplitPoint, order: str = "seq") -> DataFrame:
    """The live rows (a ``seq`` filter that reaches the scan)."""
    return comments.where(~is_history(point, order))


def slice_labels(comments: DataFrame, point: SplitPoint, order: str = "seq") -> DataFrame:
    """``seq`` and ``slice`` ('history' or 'live') for every row."""
    return comments.select(
        F.col(order), F.when(is_history(point, order), F.lit(HISTORY)).otherwise(F.lit(LIVE)).alias("slice")
    )


def split_counts(comments: DataFrame, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """One row: total, history and live row counts of the split."""
    ratio = check_ratio(ratio)
    agg = comments.agg(F.count(F.lit(1)).alias("total_rows"))
    total = F.col("total_rows")
    history = F.floor(total.cast("double") * F.lit(ratio)).cast("bigint")
    guarded = F.when(total > 0, total).otherwise(F.raise_error(F.lit("cannot split an empty export")))
    return agg.select(
        guarded.cast("bigint").alias("total_rows"),
        history.alias("history_rows"),
        (total - history).cast("bigint").alias("live_rows"),
    )
