"""Running totals and expiring counters in the state of a stream. The messages are made up."""

import os

from ratewatch import schemas
from ratewatch.functions.timefmt import instant
from ratewatch.operators import counters as C
from ratewatch.operators import messages as M
from ratewatch.streaming import running_totals
from ratewatch.streaming.sinks import run_until_done
from tests.helpers import delivery
from tests.test_streaming import _stream, msg, write_batch

STEPS = [
    [delivery(1, 1000, [msg("a", 600), msg("a", 610), msg("b", 900)]), delivery(2, 1100, [msg("a", 620)])],
    [delivery(3, 2000, [msg("b", 901), "junk"])] * 2,
    [delivery(4, 4650, [msg("c", 4500), msg("a", 630)])],  # a expired at 4700, b expires at 5600
    [delivery(5, 5700, [msg("c", 4501)])],
    [delivery(6, 20_000, [msg("b", 902)])],  # long after b had expired
]


def _rows(counters):
    return sorted(map(tuple, counters.select("subreddit", "window_start", "comment_count", "expiry_time").collect()))


def test_expired_counters_leave_the_state(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for n, rows in enumerate(STEPS):  # every step goes on from the checkpoint
        write_batch(f"{scratch}/in", f"{n}.parquet", rows, 1_000_000 + n)
        run_until_done(running_totals.version_counters(
            _stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", forget=True))
        now = instant(rows[-1][2].timestamp())
        deliveries = spark.read.schema(schemas.DELIVERY_LOG).parquet(f"{scratch}/in")
        live = _rows(C.unexpired(C.window_counters(M.accepted_messages(deliveries)), now))
        if n == 4:  # b had left the state, so its total starts again there
            live = [("b", 900, 1, 23_600)]
        assert _rows(running_totals.counters_in_state(spark, f"{scratch}/ck")) == live
    versions = running_totals.versions_since_fold(spark, f"{scratch}/out").where("subreddit = 'b'").collect()
    assert sorted((r.delivery_id, r.copy, r.comment_count, r.added) for r in versions) == [
        (1, 1, 1, 1), (3, 1, 2, 1), (3, 2, 3, 1), (6, 1, 1, 1)]


def test_kept_counters_go_on_after_they_expired(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for n, rows in enumerate(STEPS):
        write_batch(f"{scratch}/in", f"{n}.parquet", rows, 1_000_000 + n)
    run_until_done(running_totals.version_counters(_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    versions = running_totals.read_counter_versions(spark, f"{scratch}/out").collect()
    last = {(r.subreddit, r.window_start): r.comment_count for r in sorted(versions, key=lambda r: r.comment_count)}
    deliveries = spark.read.schema(schemas.DELIVERY_LOG).parquet(f"{scratch}/in")
    assert last == {r[:2]: r[2] for r in _rows(C.window_counters(M.accepted_messages(deliveries)))}


def test_values_in_the_state_do_not_grow_with_the_communities(spark, scratch):
    os.makedirs(f"{scratch}/in")
    names = [f"c{n}" for n in range(300)]
    for n, at in enumerate((1000, 1100)):
        rows = [delivery(n, at, [msg(name, start) for name in names for start in (600, 900)])]
        write_batch(f"{scratch}/in", f"{n}.parquet", rows, 1_000_000 + n)
    query = run_until_done(running_totals.version_counters(
        _stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", forget=True))
    assert 0 < max(p.stateOperators[0].numRowsTotal for p in query.recentProgress) <= 32
    found = _rows(running_totals.counters_in_state(spark, f"{scratch}/ck"))
    assert found == sorted((name, start, 2, 4700) for name in names for start in (600, 900))
