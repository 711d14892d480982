"""The replay producer's data steps: text defaults, lenient numbers, canonical records,
rejections, record caps and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch.functions import numbers as N
from ratewatch.functions import text as T
from ratewatch.functions.timefmt import epoch_seconds_floor, instant, iso_stamp
from ratewatch.operators.ordinal import nth_value

INFINITE_CREATED = "infinite_created_utc"
INFINITE_SCORE = "infinite_score"


def text_defaults(comments: DataFrame) -> DataFrame:
    """``seq`` with the defaulted key, author and body."""
    return comments.select(
        "seq",
        T.default_key(F.col("subreddit")).alias("subreddit"),
        T.default_author(F.col("author")).alias("author"),
        T.default_body(F.col("body")).alias("body"),
    )


def lenient_numbers(comments: DataFrame) -> DataFrame:
    """``created_utc_num``, ``score_num`` and ``rejected`` (a number is infinite)."""
    return comments.select(
        "seq",
        N.lenient_int(F.col("created_utc")).alias("created_utc_num"),
        N.lenient_int(F.col("score")).alias("score_num"),
        (N.is_infinite_text(F.col("created_utc")) | N.is_infinite_text(F.col("score"))).alias("rejected"),
    )


def reject_reason(comments: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: null for rows the producer accepts."""
    return comments.withColumn(
        "reject_reason",
        F.when(N.is_infinite_text(F.col("created_utc")), F.lit(INFINITE_CREATED)).when(
            N.is_infinite_text(F.col("score")), F.lit(INFINITE_SCORE)
        ),
    )


def accepted_rows(comments: DataFrame) -> DataFrame:
    """Rows the producer accepts (no infinite number)."""
    return reject_reason(comments).where(F.col("reject_reason").isNull()).drop("reject_reason")


def reject_malformed(comments: DataFrame) -> DataFrame:
    """``seq`` and ``reason`` of the rows the producer skips."""
    return reject_reason(comments).where(F.col("reject_reason").isNotNull()).select(
        "seq", F.col("reject_reason").alias("reason")
    )


def normalize_records(comments: DataFrame, now=None) -> DataFrame:
    """The seven-field canonical record of every accepted row, stamped with one instant."""
    ts = instant(now)
    return accepted_rows(comments).select(
        "seq",
        T.default_key(F.col("subreddit")).alias("subreddit"),
        T.body_truncate(T.default_body(F.col("body"))).alias("body"),
        N.lenient_int(F.col("created_utc")).alias("created_utc"),
        N.lenient_int(F.col("score")).alias("score"),
        T.default_author(F.col("author")).alias("author"),
        iso_stamp(ts).alias("ingested_at"),
        epoch_seconds_floor(ts).alias("ingested_epoch"),
    )


def check_cap(n) -> int | None:
    """A record cap as None (no cap) or a positive int; negative caps are an error."""
    if n is None or n == 0:
        return None
    if n < 0:
        raise ValueError(f"record cap must not be negative, got {n}")
    return int(n)


def capped(comments: DataFrame, n) -> DataFrame:
    """Rows up to and including the ``n``-th accepted row in ``seq`` order (all without a cap)."""
    n = check_cap(n)
    if n is None:
        return comments
    last = nth_value(accepted_rows(comments), "seq", n)
    return comments if last is None else comments.where(F.col("seq") <= F.lit(last))


def first_n_records(comments: DataFrame, n=None) -> DataFrame:
    """``seq`` and defaulted ``subreddit`` of the first ``n`` accepted rows in file order."""
    return accepted_rows(capped(comments, n)).select(
        "seq", T.default_key(F.col("subreddit")).alias("subreddit")
    )


def ingest_counts(comments: DataFrame, n=None) -> DataFrame:
    """One row: rows sent and skipped by the producer (up to the ``n``-th accepted row)."""
    considered = reject_reason(capped(comments, n))
    return considered.agg(
        F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("sent"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("skipped"),
    )


def to_messages(records: DataFrame) -> DataFrame:
    """``seq``, ``partition_key`` and ``value`` (the record as JSON, nulls kept)."""
    fields = ["subreddit", "body", "created_utc", "score", "author", "ingested_at", "ingested_epoch"]
    return records.select(
        "seq",
        T.partition_key(F.col("subreddit")).alias("partition_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"),
    )


def publish_records(comments: DataFrame, now=None, n=None) -> DataFrame:
    """Messages for the accepted rows of ``comments`` (capped at ``n`` accepted rows)."""
    return to_messages(normalize_records(capped(comments, n), now))


def blank_key_losses(comments: DataFrame) -> DataFrame:
    """Rows the producer accepts whose key strips to the empty string, per raw key.

    They are published with an empty key and the consumer rejects empty keys, so they are
    never counted. One partial aggregation per raw key."""
    return (
        accepted_rows(comments)
        .where(T.default_key(F.col("subreddit")) == F.lit(""))
        .groupBy(F.col("subreddit").alias("raw_subreddit"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )
