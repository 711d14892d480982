"""Inputs shared by the jobs: tables, the history slice, the stored baseline and the clock."""

from __future__ import annotations

import hashlib
import logging
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.operators import baseline as B
from ratewatch.operators import split as S
from ratewatch.session import checkpoint_root, configure
from ratewatch.sources import stores
from ratewatch.sources.tables import read_table, read_table_stream
from ratewatch.streaming.sinks import run_until_done
from ratewatch.streaming.window_table import add_increments

log = logging.getLogger("ratewatch")
_CATCHING_UP = threading.Lock()


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comment export table (session configured first)."""
    configure(spark)
    return read_table(spark, data_dir, "comment_log")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery table (session configured first)."""
    configure(spark)
    return read_table(spark, data_dir, "delivery_log")


def one_per_message(messages: DataFrame) -> DataFrame:
    """One row per (delivery_id, position): rows equal in delivery_id are copies of one batch,
    so their messages are identical. Applied to narrow per-message results, the shuffle moves
    those columns only, never the delivered record arrays."""
    return messages.dropDuplicates(["delivery_id", "position"])


def history_rows(spark: SparkSession, data_dir: str, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """The history slice of the ordered split."""
    c = comments(spark, data_dir)
    return S.history_slice(c, S.split_point(c, ratio))


def live_rows(spark: SparkSession, data_dir: str, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """The live slice of the ordered split."""
    c = comments(spark, data_dir)
    return S.live_slice(c, S.split_point(c, ratio))


def history_baseline(spark: SparkSession, data_dir: str, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """The hourly baseline of the history slice (not stored)."""
    return B.hourly_baseline(B.history_project(history_rows(spark, data_dir, ratio)))


def stored_baseline(spark: SparkSession, data_dir: str, workspace: str) -> DataFrame:
    """Build the baseline, write it as the baseline table of ``workspace`` (a folder this run
    created) and read it back with its schema."""
    path = f"{workspace}/baseline"
    stores.write_baseline(history_baseline(spark, data_dir), path)
    return stores.read_baseline(spark, path)


def latest_arrival(deliveries_df: DataFrame) -> Column:
    """The latest delivery arrival as a timestamp literal (the default report instant); a null
    instant when nothing has arrived, so reports at it are empty."""
    micros = deliveries_df.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(int(micros)))


def report_instant(deliveries_df: DataFrame, now=None) -> Column:
    """``now`` as a timestamp column, defaulting to the latest arrival."""
    from ratewatch.functions.timefmt import instant

    return latest_arrival(deliveries_df) if now is None else instant(now)


def live_counters(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S) -> str:
    """The live counter table over the deliveries of ``data_dir``, brought up to date; returns its path.

    An application keeps one such table for each folder and window length, and a call adds only what
    was delivered since the last one. Deliveries are only ever added to a folder, never replaced."""
    configure(spark)
    name = hashlib.sha256(f"{data_dir} {int(window_s)}".encode()).hexdigest()[:16]
    table = f"{checkpoint_root(spark)}/ratewatch/live-counters-{spark.conf.get('spark.app.id', 'shared')}-{name}"
    with _CATCHING_UP:  # two queries can't write to one checkpoint
        stream = read_table_stream(spark, data_dir, "delivery_log")
        run_until_done(add_increments(stream, table, f"{table}-checkpoint", window_s))
    return table
