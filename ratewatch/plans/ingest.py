"""Producer jobs: number parsing, text defaults, canonical records and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewatch.operators import ingest as I
from ratewatch.plans.common import comments, live_rows, log
from ratewatch.session import new_workspace
from ratewatch.sources.stores import write_messages


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and creation time read as the producer reads them, flagging infinite numbers."""
    return I.lenient_numbers(comments(spark, data_dir))


def text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, author and body of every comment with the producer's defaults applied."""
    return I.text_defaults(comments(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Canonical records of every accepted row, stamped with one instant (default: now)."""
    return I.normalize_records(comments(spark, data_dir), now)


def reject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments the producer skips because a number in them is infinite, with the reason."""
    return I.reject_malformed(comments(spark, data_dir))


def first_n_records(spark: SparkSession, data_dir: str, n=None) -> DataFrame:
    """The first ``n`` accepted records in file order (all of them when ``n`` is None or 0)."""
    return I.first_n_records(comments(spark, data_dir), n)


def ingest_counts(spark: SparkSession, data_dir: str, n=None) -> DataFrame:
    """Rows the producer sends and skips over the live slice."""
    return I.ingest_counts(live_rows(spark, data_dir), n)


def publish_live_messages(spark: SparkSession, data_dir: str, now=None, n=None) -> DataFrame:
    """Normalize the live slice, skip malformed rows and publish JSON messages routed by key.

    Messages are written to a folder, grouped by routing key; sent and skipped counts are
    logged. Returns the published messages."""
    live = live_rows(spark, data_dir)
    messages = I.publish_records(live, now, n)
    out = f"{new_workspace(spark, 'messages')}/messages"
    write_messages(messages, out)
    counts = I.ingest_counts(live, n).first()
    log.info("producer: sent=%d skipped=%d", counts.sent, counts.skipped)
    return spark.read.schema(messages.schema).json(out).select("seq", "partition_key", "value")


def blank_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-slice records published with an empty key (which the consumer rejects), per raw key."""
    return I.blank_key_losses(live_rows(spark, data_dir))
