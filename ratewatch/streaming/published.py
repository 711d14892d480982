"""From uploaded comment files to live counts by two streams, one reading what the other published.

The first stream turns the records of each new file into messages. It appends them to a folder whose
log names the files of every finished micro-batch; the second stream reads only files in that log. So
either can fail and go on from its checkpoint: a half-written micro-batch is never seen, and a
repeated one isn't read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewatch import defaults
from ratewatch.functions.windows import window_floor
from ratewatch.operators import ingest as I
from ratewatch.operators.counters import window_counters
from ratewatch.operators.messages import accepted_only, validate_messages
from ratewatch.sources.csv_text import parse_csv_files
from ratewatch.streaming.counting import observed
from ratewatch.streaming.sinks import VersionedSink

PUBLISHED = "published"
MESSAGES = "partition_key string, value string, arrived_at timestamp"


def publish_files(files: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start publishing the records of each file (``content``) in ``folder``, stamped with the time of
    its upload. Records with an infinite number are skipped; both are counted as figures."""
    # One number goes along with each record: here the time, all that a message needs of its file.
    timed = files.select(F.unix_micros("uploaded_at").alias("file_id"), "content")
    records = I.reject_reason(parse_csv_files(timed).withColumnRenamed("file_id", "seq")).observe(
        PUBLISHED, F.count_if(F.col("reject_reason").isNull()).alias("sent"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("skipped"))
    uploaded = F.timestamp_micros("seq")
    messages = I.to_messages(I.normalize_records(records, uploaded)).select(
        "partition_key", "value", uploaded.alias("arrived_at"))
    writer = messages.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(folder)


def count_published(spark: SparkSession, folder: str, table: str, checkpoint: str, window_s: int = defaults.WINDOW_S,
                    ttl_s: int = defaults.TTL_S, available_now: bool = True) -> StreamingQuery:
    """Start counting the messages published in ``folder`` per key and window."""
    messages = spark.readStream.schema(MESSAGES).parquet(folder)
    checked = validate_messages(messages.withColumn("payload", F.col("value")).withColumn("error", F.lit(None).cast("string")))
    accepted = accepted_only(observed(checked)).withColumn("window_start", window_floor(F.col("epoch"), window_s))
    counts = window_counters(accepted.where("window_start is not null"), ttl_s)
    writer = counts.writeStream.outputMode("update").foreachBatch(VersionedSink(table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
