"""Counting messages once although their batch is sent again, with a memory that forgets.

A source that doesn't hear back sends a failed batch again. Remembering every message for ever would
let the state grow with the stream. Here each message identity is one keyed value, the time it last
arrived, and a timer removes it once it hasn't arrived for ``remember_s`` seconds. So the state holds
about as many identities as arrive in that time.

The identities decide what counts; the counts themselves are increments. Each micro-batch writes its
own, so a repeated micro-batch replaces itself, and readers add them up.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from ratewatch import defaults
from ratewatch.functions.windows import window_floor
from ratewatch.operators.messages import FENCE, checked_messages
from ratewatch.streaming.sinks import VersionedSink, read_versions
from ratewatch.streaming.starting import start

_COUNTED = "subreddit string, window_start bigint, arrived bigint"
INCREMENTS = "subreddit string, window_start bigint, added bigint, last_arrived bigint"


class IdentityMemory(StatefulProcessor):
    """Lets an occurrence through unless its identity arrived at most ``remember_s`` seconds before.

    Every arrival renews the memory, whether it counted or not. Messages without a number all pass and
    leave nothing behind. Times are in microseconds."""

    def __init__(self, remember_s: int):
        self.memory = int(remember_s) * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "arrived bigint")

    def _forget_at(self, arrived: int) -> int:
        """The first millisecond at which an identity that last arrived then may be forgotten."""
        return (arrived + self.memory) // 1000 + 1

    @staticmethod
    def _counted(row: Row) -> Row:
        return Row(subreddit=row.subreddit, window_start=row.window_start, arrived=row.arrived)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        ordered = sorted(rows, key=lambda r: (r.arrived, r.delivery_id, r.position))
        if not ordered[0].numbered:
            yield from (self._counted(row) for row in ordered if row.window_start is not None)
            return
        kept = self.seen.get()
        last = kept[0] if kept else None
        for row in ordered:
            new = last is None or row.arrived - last > self.memory
            last = row.arrived if last is None else max(last, row.arrived)
            if new and row.window_start is not None:
                yield self._counted(row)
        self.seen.update((last,))
        if kept is None:
            self.handle.registerTimer(self._forget_at(last))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        due = self._forget_at(self.seen.get()[0])
        if due > timerValues.getCurrentWatermarkInMs():  # it has arrived since the timer was set
            self.handle.registerTimer(due)
        else:
            self.seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def _increments(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("subreddit", "window_start").agg(
        F.count(F.lit(1)).alias("added"), F.max("arrived").alias("last_arrived"))


def count_remembering(stream: DataFrame, table: str, checkpoint: str, remember_s: int = defaults.TTL_S,
                      window_s: int = defaults.WINDOW_S, available_now: bool = True, state_partitions: int | None = None):
    """Start counting the accepted messages of ``stream``, deliveries in order of arrival.

    An identity is (shard_id, sequence_number); messages without a number are all different. How the
    stream is cut into micro-batches makes no difference."""
    checked = checked_messages(stream.withWatermark("arrived_at", "0 seconds")).where(F.col(FENCE) >= 0)
    # Messages without a number are spread over many groups, as they don't belong together.
    message = F.coalesce("sequence_number", F.concat_ws("/", "delivery_id", "position"))
    accepted = F.when(F.col("reason").isNull(), window_floor(F.col("epoch"), window_s))
    # The column of the watermark stays behind, so that no row is dropped for being late.
    narrow = checked.select(
        "shard_id", message.alias("message"), F.col("sequence_number").isNotNull().alias("numbered"), "delivery_id", "position", F.unix_micros("arrived_at").alias("arrived"),
        "subreddit", accepted.alias("window_start"))
    counted = narrow.groupBy("shard_id", "message", "numbered").transformWithState(
        IdentityMemory(remember_s), _COUNTED, "Update", "eventTime")
    return start(counted, VersionedSink(table, _increments), checkpoint, available_now, state_partitions)


def read_remembered(spark: SparkSession, table: str, ttl_s: int = defaults.TTL_S) -> DataFrame:
    """The counter of every (key, window) that :func:`count_remembering` wrote."""
    return read_versions(spark, table, StructType.fromDDL(INCREMENTS)).groupBy("subreddit", "window_start").agg(
        F.sum("added").alias("comment_count"),
        (F.floor(F.max("last_arrived") / 1_000_000) + F.lit(int(ttl_s))).cast("bigint").alias("expiry_time"))
