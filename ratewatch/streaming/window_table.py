"""The live counter table: what each micro-batch added to each window, stored by window.

A report needs one window, at the instant it is taken. So the table is partitioned by the hour that a
window starts in, and a row says how many messages of one key and window arrived at one time. Adding
up the rows that had arrived by then gives the counter at any instant, in whatever order the deliveries
came. A micro-batch writes only the hours that it changed, in a folder of its own, and replaces just
that folder when it is repeated.

Hours lie on a ring of a week, so that messages with wrong clocks can't open ever more partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratewatch import defaults
from ratewatch.functions.timefmt import epoch_seconds_floor
from ratewatch.operators import counters as C
from ratewatch.operators.messages import accepted_messages
from ratewatch.session import path_exists

_HOUR_S, _HOURS = 3600, 7 * 24

INCREMENTS = "subreddit string, window_start bigint, arrived_at timestamp, added bigint, batch_id bigint, hour int"


def hour_of(window_start: Column) -> Column:
    """The partition that holds a window."""
    return F.pmod(F.floor(window_start / _HOUR_S), F.lit(_HOURS)).cast("int")


def add_increments(stream: DataFrame, table: str, checkpoint: str, window_s: int = defaults.WINDOW_S,
                   available_now: bool = True) -> StreamingQuery:
    """Start adding the accepted messages of ``stream`` to ``table``. Keeps no state."""
    def add(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("subreddit", "window_start", "arrived_at").agg(F.count(F.lit(1)).alias("added"))
        # By ranges, a busy hour is written by many tasks and quiet ones share one.
        by_hour = added.withColumn("hour", hour_of(F.col("window_start"))).repartitionByRange("hour", F.xxhash64("subreddit"))
        by_hour.sortWithinPartitions("hour", "window_start").write.mode("overwrite").partitionBy("hour").parquet(
            f"{table}/batch_id={int(batch_id)}")

    accepted = accepted_messages(stream, window_s, positions=False).select("subreddit", "window_start", "arrived_at")
    writer = accepted.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def counters_at(spark: SparkSession, table: str, now: Column, window_start: Column | None = None,
                ttl_s: int = defaults.TTL_S) -> DataFrame:
    """The counters that are unexpired at ``now``, as they stood then: all, or those of one window."""
    schema = StructType.fromDDL(INCREMENTS)
    rows = spark.read.schema(schema).parquet(table) if path_exists(spark, table) else spark.createDataFrame([], schema)
    if window_start is not None:
        rows = rows.where((F.col("hour") == hour_of(window_start)) & (F.col("window_start") == window_start))
    counters = rows.where(F.col("arrived_at") <= now).groupBy("subreddit", "window_start").agg(
        F.sum("added").alias("comment_count"),
        (epoch_seconds_floor(F.max("arrived_at")) + F.lit(int(ttl_s))).alias("expiry_time"))
    return C.unexpired(counters, now)
