"""Live counters per (key, window) and the views readers take of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.functions.timefmt import epoch_seconds, epoch_seconds_floor
from ratewatch.functions.windows import window_floor


def window_counters(accepted: DataFrame, ttl_s: int = defaults.TTL_S) -> DataFrame:
    """One counter per (subreddit, window_start): accepted messages and the expiry of its
    last write (latest arrival, whole seconds, plus ``ttl_s``). Works on streams too."""
    return accepted.groupBy("subreddit", "window_start").agg(
        F.count(F.lit(1)).alias("comment_count"),
        F.max("arrived_at").alias("_last_arrival"),
    ).select(
        "subreddit", "window_start", "comment_count",
        (epoch_seconds_floor(F.col("_last_arrival")) + F.lit(int(ttl_s))).alias("expiry_time"),
    )


def arrived_by(deliveries: DataFrame, now: Column) -> DataFrame:
    """Deliveries that reached the counting job at or before ``now``."""
    return deliveries.where(F.col("arrived_at") <= now)


def current_window_start(now: Column, window_s: int = defaults.WINDOW_S) -> Column:
    """Start of the window holding ``now``."""
    return window_floor(epoch_seconds(now), window_s)


def unexpired(counters: DataFrame, now: Column) -> DataFrame:
    """Counters whose expiry lies after ``now``."""
    return counters.where(F.col("expiry_time").cast("double") > epoch_seconds(now))


def first_copy_per_identity(messages: DataFrame) -> DataFrame:
    """Of the messages sharing (shard_id, sequence_number), the one in the earliest-arriving
    delivery (ties: smaller delivery_id, then earlier position)."""
    fields = [c for c in messages.columns if c not in ("shard_id", "sequence_number")]
    best = messages.groupBy("shard_id", "sequence_number").agg(
        F.min_by(F.struct(*fields), F.struct("arrived_at", "delivery_id", "position")).alias("m")
    )
    return best.select("shard_id", "sequence_number", *[F.col(f"m.{c}").alias(c) for c in fields])
