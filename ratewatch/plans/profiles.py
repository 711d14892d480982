"""Profiles and estimates: number parsing outcomes, top keys, distinct keys, heavy hitters and
baseline quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch import defaults
from ratewatch.operators import audits as A
from ratewatch.operators import baseline as B
from ratewatch.operators import messages as M
from ratewatch.operators import sketches as K
from ratewatch.plans.common import comments, deliveries, history_baseline
from ratewatch.session import new_workspace


def numeric_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of the producer's number reading per column, with example raw values."""
    return A.numeric_parse_profile(comments(spark, data_dir))


def approx_top_keys_by_volume(spark: SparkSession, data_dir: str, k: int = defaults.TOP_KEYS) -> DataFrame:
    """The ``k`` keys with the most comments over the whole export."""
    return K.top_keys_estimate(B.history_project(comments(spark, data_dir)), k)


def add_to_summaries(comments_read: DataFrame, store: str, load: str) -> None:
    """Add the comments of one load to the daily summaries in ``store``; a repeated load replaces itself
    and no other summary is touched."""
    K.daily_summaries(comments_read).write.mode("overwrite").parquet(f"{store}/load={load}")


def rolling_top_communities(spark: SparkSession, data_dir: str, days: int = 7, k: int = defaults.TOP_KEYS) -> DataFrame:
    """The busiest keys of every period of ``days`` days, from stored daily summaries."""
    store = f"{new_workspace(spark, 'daily-summaries')}/summaries"
    add_to_summaries(B.history_project(comments(spark, data_dir)), store, "export")
    return K.rolling_top_keys(spark.read.parquet(store), days, k)


def approx_distinct_live_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys per live window (exact for small windows)."""
    # Copies of a delivery repeat keys already counted, so no de-duplication is needed.
    return K.distinct_keys_per_window(M.accepted_messages(deliveries(spark, data_dir), positions=False))


def approx_window_heavy_hitters(spark: SparkSession, data_dir: str, phi: float = 0.05) -> DataFrame:
    """Keys holding at least ``phi`` of a live window's messages."""
    return K.heavy_hitters_per_window(M.accepted_messages(deliveries(spark, data_dir), positions=False), phi)


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the hourly baseline rate over well-supported keys."""
    return K.rate_quantiles(B.min_support_filter(history_baseline(spark, data_dir), defaults.MIN_TOTAL))
