"""The counter store keeps its counts over folds, restarts and later messages."""

import os

from pyspark.sql import functions as F

from ratewatch import schemas
from ratewatch.functions.timefmt import instant
from ratewatch.operators import counters as C
from ratewatch.operators import messages as M
from ratewatch.plans import live, serving
from ratewatch.streaming import counter_store as K
from ratewatch.streaming import running_totals
from ratewatch.streaming.sinks import run_until_done
from tests.helpers import delivery
from tests.test_streaming import _stream, msg, write_batch


def rows(df):
    return sorted(tuple(r)[:4] for r in df.collect())


def test_fold_keeps_counts_and_the_stream_goes_on(spark, scratch):
    src, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    os.makedirs(src)

    def run():
        run_until_done(running_totals.version_counters(_stream(spark, src), store, ck))

    first = delivery(1, 1000, [msg("a", 600), msg("old", 10)])
    write_batch(src, "part-0.parquet", [first, first], 1_000_000)
    run()
    write_batch(src, "part-1.parquet", [delivery(2, 6000, [msg("a", 610), msg("b", 6050)])], 1_000_001)
    run()
    now = instant(6100)
    arrived = spark.read.schema(schemas.DELIVERY_LOG).parquet(src)
    expected = rows(C.unexpired(C.window_counters(M.accepted_messages(arrived)), now))
    base = spark.createDataFrame([("b", 2000, 0, 0, 0.0, 6.0)], schemas.BASELINE)
    report = serving.report_on_store(spark, store, base, now).collect()
    assert [(r.subreddit, r.status) for r in report] == [("b", "TRENDING")]

    folded = K.fold_store(spark, store, now)
    assert rows(folded) == expected == [("a", 600, 3, 9600), ("b", 6000, 1, 9600)]
    assert {r.subreddit: r.versions for r in folded.collect()} == {"a": 3, "b": 1}
    assert serving.report_on_store(spark, store, base, now).collect() == report
    assert rows(K.fold_store(spark, store, now)) == expected

    # a batch that runs again after it was folded is not counted twice
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    run()
    assert rows(K.read_store(spark, store)) == expected

    write_batch(src, "part-2.parquet", [delivery(3, 6200, [msg("a", 620), msg("old", 20)])], 1_000_002)
    run()
    assert rows(K.read_store(spark, store)) == [("a", 600, 4, 9800), ("b", 6000, 1, 9600), ("old", 0, 1, 9800)]


def test_unfinished_fold_is_ignored(spark, scratch):
    src, store = f"{scratch}/src", f"{scratch}/store"
    os.makedirs(src)
    write_batch(src, "part-0.parquet", [delivery(1, 1000, [msg("a", 600)])], 1_000_000)
    run_until_done(running_totals.version_counters(_stream(spark, src), store, f"{scratch}/ck"))
    os.makedirs(f"{store}-folded/1_0_failed")
    assert rows(K.read_store(spark, store)) == [("a", 600, 1, 4600)]
    assert rows(K.fold_store(spark, store, instant(1000))) == [("a", 600, 1, 4600)]


def test_folded_store_equals_unexpired_counters(spark, sf01):
    got = rows(serving.counter_store_compaction(spark, sf01))
    assert got and got == rows(live.counter_ttl(spark, sf01))


def test_archive_holds_each_counted_message_once(spark, sf01):
    kept = live.archive_live_messages(spark, sf01)
    start = F.floor(F.col("ingested_epoch") / 300) * 300
    got = kept.groupBy("subreddit", start.cast("bigint").alias("window_start")).count()
    assert sorted(map(tuple, got.collect())) == sorted(
        tuple(r)[:3] for r in live.count_live_windows_exactly_once(spark, sf01).collect())
    assert kept.where("created_utc is not null and author is not null and body is not null").count() > 0
