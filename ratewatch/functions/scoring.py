"""Trend scoring of a live window count against a historical hourly rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewatch import defaults


def hourly_rate(total: Column, earliest: Column, latest: Column, eps: float = defaults.HOURS_EPSILON):
    """(hours_covered, avg_comments_per_hour); the epsilon is always added."""
    hours = (latest.cast("double") - earliest.cast("double")) / F.lit(3600.0)
    return hours, total.cast("double") / (hours + F.lit(float(eps)))


def hourly_extrapolation(count: Column, window_s=defaults.WINDOW_S) -> Column:
    """A window count scaled to an hourly rate, as if the window were complete."""
    ws = window_s if isinstance(window_s, Column) else F.lit(int(window_s))
    return count.cast("double") * (F.lit(3600.0) / ws.cast("double"))


def activity_ratio(current: Column, baseline: Column) -> Column:
    """Current over baseline rate; 0 unless the baseline is a positive number."""
    positive = baseline.isNotNull() & ~F.isnan(baseline) & (baseline > F.lit(0.0))
    return F.when(positive, current / baseline).otherwise(F.lit(0.0))


def trend_status(ratio: Column, threshold=defaults.THRESHOLD) -> Column:
    """TRENDING at or above the threshold (inclusive, unrounded), else NORMAL."""
    th = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(ratio >= th, F.lit(defaults.TRENDING)).otherwise(F.lit(defaults.NORMAL))


def trend_level(trending_count: Column) -> Column:
    """green below 5, yellow below 10, red from 10 up."""
    return (
        F.when(trending_count < F.lit(defaults.LEVEL_YELLOW), F.lit("green"))
        .when(trending_count < F.lit(defaults.LEVEL_RED), F.lit("yellow"))
        .otherwise(F.lit("red"))
    )
