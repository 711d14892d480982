"""Declared schemas for every dataset the workload reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names):
    return [StructField(n, StringType(), True) for n in names]


COMMENT_TEXT_COLUMNS = [
    "comment_id", "subreddit", "subreddit_id", "author", "body", "created_utc", "score",
    "link_id", "parent_id", "gilded", "controversiality", "edited", "distinguished",
]

# Comment export rows as read from CSV (all text) plus the file position `seq`.
COMMENT_LOG = StructType([StructField("seq", LongType(), False)] + _strings(*COMMENT_TEXT_COLUMNS))

KINESIS = StructType(_strings("data", "partition_key", "sequence_number"))
RECORD = StructType([StructField("kinesis", KINESIS, True), StructField("event_source", StringType(), True)])

# One delivered batch of messages, as the counting job receives it.
DELIVERY_LOG = StructType([
    StructField("delivery_id", LongType(), False),
    StructField("shard_id", StringType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("records", ArrayType(RECORD, True), False),
])

UPLOAD_FILES = StructType([
    StructField("file_id", LongType(), False),
    StructField("path", StringType(), False),
    StructField("uploaded_at", TimestampType(), False),
    StructField("content", BinaryType(), False),
])

REPORT_RUNS = StructType([
    StructField("run_id", LongType(), False),
    StructField("run_at", TimestampType(), False),
    StructField("min_total", LongType(), True),
    StructField("threshold", DoubleType(), True),
    StructField("window_s", LongType(), True),
])

# Flattened messages: one row per element of `records`.
MESSAGES = StructType([
    StructField("delivery_id", LongType(), False),
    StructField("shard_id", StringType(), False),
    StructField("arrived_at", TimestampType(), False),
    StructField("position", LongType(), False),
    StructField("partition_key", StringType(), True),
    StructField("sequence_number", StringType(), True),
    StructField("data", StringType(), True),
])

CANONICAL_RECORD = StructType([
    StructField("subreddit", StringType(), True),
    StructField("body", StringType(), True),
    StructField("created_utc", LongType(), True),
    StructField("score", LongType(), True),
    StructField("author", StringType(), True),
    StructField("ingested_at", StringType(), True),
    StructField("ingested_epoch", LongType(), True),
])

BASELINE = StructType([
    StructField("subreddit", StringType(), True),
    StructField("total_comments", LongType(), False),
    StructField("earliest_ts", LongType(), True),
    StructField("latest_ts", LongType(), True),
    StructField("hours_covered", DoubleType(), True),
    StructField("avg_comments_per_hour", DoubleType(), True),
])

COUNTERS = StructType([
    StructField("subreddit", StringType(), True),
    StructField("window_start", LongType(), True),
    StructField("comment_count", LongType(), True),
    StructField("expiry_time", LongType(), True),
])

TREND_RESULT = StructType([
    StructField("subreddit", StringType(), True),
    StructField("current_5min", LongType(), True),
    StructField("current_per_hour", DoubleType(), True),
    StructField("baseline_per_hour", DoubleType(), True),
    StructField("ratio", DoubleType(), True),
    StructField("status", StringType(), True),
])

SNAPSHOT = StructType([
    StructField("generated_at", StringType(), True),
    StructField("historical_subreddits", LongType(), True),
    StructField("live_subreddits", LongType(), True),
    StructField("trending_count", LongType(), True),
    StructField("threshold", DoubleType(), True),
    StructField("results", ArrayType(TREND_RESULT, True), True),
])

# Live messages kept for good.
ARCHIVE = StructType(
    _strings("shard_id", "sequence_number", "subreddit") + [StructField("ingested_epoch", LongType(), True)]
    + _strings("ingested_at") + [StructField("created_utc", LongType(), True), StructField("score", LongType(), True)]
    + _strings("author", "body"))

# Rows parsed out of uploaded CSV files.
CSV_RECORDS = StructType([
    StructField("file_id", LongType(), False),
    StructField("record_no", LongType(), False),
    StructField("n_fields", LongType(), False),
] + _strings("id", "subreddit", "body", "created_utc", "score", "author"))

__all__ = [
    "COMMENT_LOG", "DELIVERY_LOG", "UPLOAD_FILES", "REPORT_RUNS", "MESSAGES", "CANONICAL_RECORD",
    "BASELINE", "COUNTERS", "TREND_RESULT", "SNAPSHOT", "ARCHIVE", "CSV_RECORDS", "COMMENT_TEXT_COLUMNS",
]
