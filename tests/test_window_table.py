"""The live counter table against recounting all deliveries. The messages are made up."""

import os

import pytest

from ratewatch import schemas
from ratewatch.functions.timefmt import instant
from ratewatch.operators import counters as C
from ratewatch.operators import messages as M
from ratewatch.plans import serving
from ratewatch.sources.tables import read_folder_stream
from ratewatch.streaming import window_table as W
from ratewatch.streaming.sinks import run_until_done
from tests.helpers import delivery
from tests.test_streaming import msg, write_batch

_WEEK = 7 * 24 * 3600


def _rows(counters):
    return sorted(map(tuple, counters.select("subreddit", "window_start", "comment_count", "expiry_time").collect()))


def test_counters_at_any_instant(spark, scratch):
    batches = [
        [delivery(1, 1000, [msg("a", 900), msg("a", 901), msg("b", 600)]), delivery(2, 1000, [msg("a", 902)])],
        [delivery(4, 1190, [msg("a", 950), "junk", msg("a", 950 + _WEEK), msg("far", 1e17)])],
        [delivery(3, 1100, [msg("a", 960)]), delivery(5, 9000, [msg("b", 610), msg("a", -5)])],  # one is out of order
    ]
    os.makedirs(f"{scratch}/in")
    for n, rows in enumerate(batches):
        write_batch(f"{scratch}/in", f"{n}.parquet", rows, 1_000_000 + n)
    stream = read_folder_stream(spark, f"{scratch}/in", "delivery_log", max_files_per_trigger=1)
    run_until_done(W.add_increments(stream, f"{scratch}/t", f"{scratch}/ck"))
    os.remove(f"{scratch}/ck/commits/2")  # as if the last batch had failed after writing
    os.remove(f"{scratch}/ck/commits/.2.crc")
    run_until_done(W.add_increments(stream, f"{scratch}/t", f"{scratch}/ck"))
    deliveries = spark.read.schema(schemas.DELIVERY_LOG).parquet(f"{scratch}/in")
    for now in (999, 1000, 1100.5, 1199, 4700, 9000, 12599, 20000):
        at = instant(now)
        counters = C.unexpired(C.window_counters(M.accepted_messages(C.arrived_by(deliveries, at))), at)
        assert _rows(W.counters_at(spark, f"{scratch}/t", at)) == _rows(counters)
        current = C.current_window_start(at)
        expected = _rows(counters.where(counters.window_start == current))
        assert _rows(W.counters_at(spark, f"{scratch}/t", at, current)) == expected


def test_report_reads_one_partition_and_no_deliveries(spark, sf01):
    report = serving.trend_report(spark, sf01, min_total=1)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "delivery_log" not in plan and "PartitionFilters: [isnotnull(hour" in plan
    assert report.count() > 0


def test_report_sees_what_was_delivered_since(spark, scratch, sf01):
    os.symlink(f"{sf01}/comment_log.parquet", f"{scratch}/comment_log.parquet")
    os.makedirs(f"{scratch}/delivery_log.parquet")
    seen = []
    for n in range(2):
        write_batch(f"{scratch}/delivery_log.parquet", f"{n}.parquet", [delivery(n, 1000 + n, [msg("a", 900)])], 1_000_000 + n)
        seen.append(serving._inputs(spark, scratch, None, 300, 3600)[1].first().comment_count)
    assert seen == [1, 2]


@pytest.mark.parametrize("window", [None, 900])
def test_a_table_that_no_stream_has_written_is_empty(spark, scratch, window):
    at = instant(1000)
    assert W.counters_at(spark, f"{scratch}/none", at, window and C.current_window_start(at)).count() == 0
