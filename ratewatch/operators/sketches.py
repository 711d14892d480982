"""Estimates in bounded memory: top keys, daily summaries of them that can be put together, distinct
keys per window, heavy hitters per window and quantiles of the baseline rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.functions.windows import window_floor

DAY_S = 86_400

def top_keys_estimate(projected: DataFrame, k: int = defaults.TOP_KEYS, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent keys with estimated counts, in one pass.

    Each task keeps a sketch of at most ``tracked`` keys, however many there are. A count is never
    too low, and too high by less than 0.03 % of all rows (exact up to ``tracked`` keys)."""
    found = projected.agg(F.expr(f"approx_top_k(subreddit, {int(tracked)}, {int(tracked)})").alias("top"))
    counts = found.select(F.inline("top")).select(F.col("item").alias("subreddit"), F.col("count").alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("subreddit")).limit(int(k))


def daily_summaries(projected: DataFrame, tracked: int = 10_000) -> DataFrame:
    """One row per ``day`` with any comment: a ``summary`` of at most ``tracked`` keys.

    Summaries can be put together in any way. A count taken from them is off by less than 0.03 % of
    the comments that they cover."""
    dated = projected.where("created_ts is not null").withColumn("day", window_floor(F.col("created_ts"), DAY_S))
    return dated.where("day is not null").groupBy("day").agg(
        F.expr(f"approx_top_k_accumulate(subreddit, {int(tracked)})").alias("summary"))


def _top_of(summaries: DataFrame, by: list[str], k: int, tracked: int) -> DataFrame:
    merged = summaries.groupBy(*by).agg(F.expr(f"approx_top_k_combine(summary, {int(tracked)})").alias("merged"))
    found = merged.select(*by, F.explode(F.expr(f"approx_top_k_estimate(merged, {int(k)})")).alias("top"))
    return found.select(*by, F.col("top.item").alias("subreddit"), F.col("top.count").alias("est_count"))


def top_keys_between(summaries: DataFrame, first_day: int, last_day: int, k: int = defaults.TOP_KEYS,
                     tracked: int = 10_000) -> DataFrame:
    """The ``k`` busiest keys from ``first_day`` to ``last_day``, from daily summaries alone."""
    return _top_of(summaries.where(F.col("day").between(int(first_day), int(last_day))), [], k, tracked)


def rolling_top_keys(summaries: DataFrame, days: int = 7, k: int = defaults.TOP_KEYS, tracked: int = 10_000) -> DataFrame:
    """The ``k`` busiest keys of each ``day`` and the ``days`` - 1 calendar days before it, for every
    day that has a summary."""
    later = F.transform(F.sequence(F.lit(0), F.lit(int(days) - 1)), lambda i: F.try_add("day", i * DAY_S))
    periods = summaries.select(F.explode(later).alias("day"), "summary")
    return _top_of(periods.join(summaries.select("day").distinct(), "day"), ["day"], k, tracked)


def distinct_keys_per_window(accepted: DataFrame) -> DataFrame:
    """Distinct keys per window. Each task first reduces its messages to one row per window and
    key, so one pass and little data give the exact number, whatever the size of a window."""
    return accepted.groupBy("window_start", "subreddit").agg(F.lit(1).alias("_one")).groupBy("window_start").agg(
        F.count(F.lit(1)).cast("double").alias("est_keys"))


def heavy_hitters_per_window(accepted: DataFrame, phi: float = 0.05) -> DataFrame:
    """Keys holding at least ``phi`` of a window's messages.

    Per (window, key) counts come from a partial aggregation and per-window totals from a
    second aggregation over those counts; the reported counts are exact."""
    counts = accepted.groupBy("window_start", "subreddit").agg(F.count(F.lit(1)).alias("est_count"))
    totals = counts.groupBy("window_start").agg(F.sum("est_count").alias("_total"))
    return counts.join(totals, "window_start").where(
        F.col("est_count").cast("double") >= F.lit(float(phi)) * F.col("_total").cast("double")
    ).select("window_start", "subreddit", F.col("est_count").cast("bigint").alias("est_count"))


def rate_quantiles(supported: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the hourly baseline rate (rank error about 1/accuracy)."""
    rates = supported.where(F.col("avg_comments_per_hour").isNotNull())
    agg = rates.agg(F.percentile_approx("avg_comments_per_hour", list(qs), accuracy).alias("_v"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.where(F.col("_v").isNotNull()).select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(q_arr, F.col("_i") + 1).alias("q"), "value"
    )
