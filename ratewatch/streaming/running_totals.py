"""Every version of every live counter, with the running totals kept as values in the state store.

Deliveries are applied one at a time, in order of arrival. A counter's total, and how many copies of
each delivery it has seen, are kept in the state, so a micro-batch needs none of the versions written
before. With ``forget`` a timer removes a counter once it has expired: the state then holds the live
counters only, and a message that comes later still opens the counter anew.

Reading, writing and timing one value takes far longer than counting a message. So the counters of
an hour are kept in groups, one value each: the work then grows with the messages, while the number
of values grows with the hours only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ratewatch import defaults
from ratewatch.operators.messages import accepted_messages
from ratewatch.streaming.counter_store import VERSION, last_folded_batch, versions_since_fold
from ratewatch.streaming.sinks import VersionedSink
from ratewatch.streaming.starting import start

_SPAN_S = 3600  # a group holds the counters of this many seconds
_GROUPS = 32  # for each span; fixed, as a stream has to find its counters again after a restart
_STATE = """due bigint, counters array<struct<subreddit: string, window_start: bigint, comment_count: bigint,
    expiry_time: bigint, copies: array<struct<delivery_id: bigint, copies: int>>>>"""


class RunningTotals(StatefulProcessor):
    """One row per delivery and counter that it changes: what it added and the total just after it."""

    def __init__(self, ttl_s: int, forget: bool):
        self.ttl_s, self.forget = int(ttl_s), forget

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", _STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        due, counters = self._kept()
        # Copies of a delivery hold the same messages, so one position occurs as often as there are copies.
        arrivals = defaultdict(dict)
        for r in rows:
            found = arrivals[r.subreddit, r.window_start].setdefault((r.arrived, r.delivery_id), [r.position, 0, 0])
            found[1] += r.position == found[0]
            found[2] += 1
        for counter, deliveries in arrivals.items():
            total, expiry, seen = counters.get(counter, (0, None, {}))
            for arrived, delivery in sorted(deliveries):
                _, copies, messages = deliveries[arrived, delivery]
                added, before = messages // copies, seen.get(delivery, 0)
                seen[delivery] = before + copies
                written = arrived // 1_000_000 + self.ttl_s
                for copy in range(before + 1, seen[delivery] + 1):
                    total += added
                    yield Row(delivery_id=delivery, copy=copy, subreddit=counter[0], window_start=counter[1],
                              comment_count=total, expiry_time=written, added=added)
                expiry = written if expiry is None else max(expiry, written)
            counters[counter] = (total, expiry, seen)
        self._keep(counters, due)

    def _kept(self) -> tuple[int | None, dict]:
        """When the group's timer is due, and each counter's total, expiry and copies seen of its deliveries."""
        due, counters = self.group.get() or (None, ())
        return due, {(c.subreddit, c.window_start): (c.comment_count, c.expiry_time, dict(c.copies)) for c in counters}

    def _keep(self, counters: dict, due: int | None) -> None:
        """Store the group, with a timer for the counter that expires first; ``due`` is the timer set before."""
        if self.forget:
            first = min(expiry for _, expiry, _ in counters.values())
            if due is None or first < due:
                due = first
                self.handle.registerTimer(due * 1000)
        self.group.update((due, [
            (*counter, total, expiry, list(seen.items())) for counter, (total, expiry, seen) in counters.items()]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        live = {counter: kept for counter, kept in self._kept()[1].items() if kept[1] * 1000 > now}
        if live:
            self._keep(live, None)
        else:
            self.group.clear()
        return iter(())

    def close(self) -> None:
        pass


def version_counters(stream: DataFrame, table: str, checkpoint: str, window_s: int = defaults.WINDOW_S,
                     ttl_s: int = defaults.TTL_S, forget: bool = False, available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Start recording every version of every counter in ``table``.

    With ``forget`` the running total of a counter starts again once it had expired; what each
    delivery ``added`` stays right, and readers of the store add that up."""
    def unless_folded(batch: DataFrame, batch_id: int) -> DataFrame | None:
        if batch_id > last_folded_batch(batch.sparkSession, table):
            return batch
        batch.write.format("noop").mode("overwrite").save()  # the state has to follow all the same
        return None

    accepted = accepted_messages(stream.withWatermark("arrived_at", "0 seconds"), window_s)
    # The column of the watermark stays behind, so that no row is dropped for being late.
    narrow = accepted.select(
        F.expr(f"window_start div {_SPAN_S}").alias("span"), F.pmod(F.crc32("subreddit"), F.lit(_GROUPS)).alias("part"),
        "subreddit", "window_start", "delivery_id", "position", F.unix_micros("arrived_at").alias("arrived"))
    versions = narrow.groupBy("span", "part").transformWithState(
        RunningTotals(ttl_s, forget), VERSION, "Update", "eventTime")
    return start(versions, VersionedSink(table, unless_folded), checkpoint, available_now, state_partitions)


def read_counter_versions(spark: SparkSession, table: str) -> DataFrame:
    """Every counter version written by :func:`version_counters` since the store was last folded."""
    return versions_since_fold(spark, table).drop("batch_id", "added")


def counters_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counters that the stream of ``checkpoint`` holds at this moment, read from its state."""
    state = spark.read.format("statestore").option("stateVarName", "group").load(checkpoint)
    return state.select(F.inline("value.counters")).drop("copies")
