"""Counting with a memory of identities against a plain-Python version. The messages are made up."""

import os

import pytest

from ratewatch.sources.tables import read_folder_stream
from ratewatch.streaming import remembered
from ratewatch.streaming.sinks import run_until_done
from tests import reference
from tests.helpers import delivery
from tests.test_streaming import msg, write_batch

HOUR = 3600


def _deliveries():
    a, b, late = msg("a", 600), msg("b", 900), msg("a", 100)
    rows = [
        delivery(1, 1000, [a, a, b]), delivery(2, 1200.5, [a, b], seq_start=1),  # sent again from the second message on
        delivery(3, 1300, [a], shard="shard-1"),  # the same number on another shard
        delivery(4, 1000 + HOUR, [b]),  # exactly an hour after number 0: still remembered
        delivery(5, 1000 + 2 * HOUR, ["junk"]),  # renews number 0 though it can't count
        delivery(6, 1001 + 3 * HOUR, [late]),  # longer than an hour after: counts again
        delivery(7, 1002 + 3 * HOUR, [msg("c", 600), late]),
    ]
    for records in (rows[0][3], rows[3][3]):  # messages without a number are all different
        records += [{"kinesis": {"data": a, "partition_key": None, "sequence_number": None}, "event_source": None}] * 2
    return rows + [rows[-1], delivery(8, 1003 + 6 * HOUR, [a], seq_start=90)]


def _expected(rows, remember_s):
    seen, counts = {}, {}
    for i, row in enumerate(sorted(rows, key=lambda r: (r[2], r[0]))):
        for place, record in enumerate(row[3]):
            k = record["kinesis"]
            name = (row[1], k["sequence_number"] if k["sequence_number"] is not None else (i, place))
            new = name not in seen or (row[2] - seen[name]).total_seconds() > remember_s
            seen[name] = row[2]
            key, epoch, reason = reference.check_message(k["data"], row[2].timestamp())
            if new and reason is None:
                n, _ = counts.get((key, epoch // 300 * 300), (0, 0))
                counts[key, epoch // 300 * 300] = n + 1, int(row[2].timestamp()) + 3600
    return counts


@pytest.mark.parametrize("cuts", [[9], [1, 2, 3, 4, 5, 6, 7, 8, 9], [2, 5, 9]])
def test_counts_do_not_depend_on_the_cut_into_batches(spark, scratch, cuts):
    rows = _deliveries()
    os.makedirs(f"{scratch}/in")
    begin = 0
    for n, end in enumerate(cuts):
        write_batch(f"{scratch}/in", f"{n}.parquet", rows[begin:end], 1_000_000 + n)
        begin = end
        if n in (0, len(cuts) - 1):  # the second run goes on from the checkpoint
            stream = read_folder_stream(spark, f"{scratch}/in", "delivery_log", max_files_per_trigger=1)
            run_until_done(remembered.count_remembering(stream, f"{scratch}/out", f"{scratch}/ck"))
    found = remembered.read_remembered(spark, f"{scratch}/out").collect()
    assert {(r.subreddit, r.window_start): (r.comment_count, r.expiry_time) for r in found} == _expected(rows, HOUR)
    state = spark.read.format("statestore").option("stateVarName", "seen").load(f"{scratch}/ck")
    assert {r.message for r in state.select("key.message").collect()} == {"90"}  # all others are forgotten
