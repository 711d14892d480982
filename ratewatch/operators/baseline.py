"""Historical hourly rate per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.functions.numbers import history_time
from ratewatch.functions.scoring import hourly_rate


def history_project(comments: DataFrame, key: str = "subreddit", ts: str = "created_utc") -> DataFrame:
    """``seq``, the key exactly as written and ``created_ts``; rows without a key are dropped."""
    cols = (["seq"] if "seq" in comments.columns else []) + [
        F.col(key).alias("subreddit"), history_time(F.col(ts)).alias("created_ts"),
    ]
    return comments.where(F.col(key).isNotNull()).select(*cols)


def key_activity_stats(projected: DataFrame) -> DataFrame:
    """Rows, earliest and latest time per key (rows with a null time still count)."""
    return projected.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.min("created_ts").alias("earliest_ts"),
        F.max("created_ts").alias("latest_ts"),
    )


def with_hourly_rate(stats: DataFrame, eps: float = defaults.HOURS_EPSILON) -> DataFrame:
    hours, avg = hourly_rate(F.col("total_comments"), F.col("earliest_ts"), F.col("latest_ts"), eps)
    return stats.select(
        "subreddit", "total_comments", "earliest_ts", "latest_ts",
        hours.alias("hours_covered"), avg.alias("avg_comments_per_hour"),
    )


def hourly_baseline(projected: DataFrame, eps: float = defaults.HOURS_EPSILON) -> DataFrame:
    """Per key: total, earliest and latest time, hours covered and average comments per hour."""
    return with_hourly_rate(key_activity_stats(projected), eps)


def min_support_filter(baseline: DataFrame, min_total: int = defaults.MIN_TOTAL) -> DataFrame:
    """Keys with at least ``min_total`` historical comments."""
    return baseline.where(F.col("total_comments") >= F.lit(int(min_total))).select(
        "subreddit", "total_comments", "avg_comments_per_hour"
    )


def top_keys_by_volume(baseline: DataFrame, k: int = defaults.TOP_KEYS) -> DataFrame:
    """The ``k`` keys with the most comments, ties by key; ``rank`` 1..k."""
    top = baseline.orderBy(F.desc("total_comments"), F.asc("subreddit")).limit(int(k))
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("total_comments"), F.asc("subreddit"))
    return top.select(
        F.row_number().over(w).alias("rank"), "subreddit", "total_comments", "avg_comments_per_hour"
    )


def merge_stats(baseline: DataFrame, added: DataFrame, eps: float = defaults.HOURS_EPSILON) -> DataFrame:
    """Fold key statistics of new history rows (``added``: subreddit, created_ts) into a stored
    baseline; totals add up, spans widen and the hourly rate is recomputed."""
    new_stats = key_activity_stats(added)
    both = baseline.select("subreddit", "total_comments", "earliest_ts", "latest_ts").unionByName(new_stats)
    merged = both.groupBy("subreddit").agg(
        F.sum("total_comments").cast("bigint").alias("total_comments"),
        F.min("earliest_ts").alias("earliest_ts"),
        F.max("latest_ts").alias("latest_ts"),
    )
    return with_hourly_rate(merged, eps)
