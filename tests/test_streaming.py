"""Counting streams over several micro-batches, restarts and replays (made-up messages)."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from ratewatch import schemas
from ratewatch.operators import counters as C
from ratewatch.operators import messages as M
from ratewatch.functions.timefmt import instant
from ratewatch.sources.tables import read_folder_stream
from ratewatch.streaming import running_totals
from ratewatch.streaming.sinks import run_until_done
from tests.helpers import b64, delivery

ARROW = pa.schema([
    ("delivery_id", pa.int64()), ("shard_id", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC")),
    ("records", pa.list_(pa.struct([("kinesis", pa.struct([("data", pa.string()), ("partition_key", pa.string()),
                                                           ("sequence_number", pa.string())])),
                                    ("event_source", pa.string())]))),
])


def write_batch(folder, name, rows, mtime):
    cols = list(zip(*rows)) if rows else [[], [], [], []]
    table = pa.table({"delivery_id": list(cols[0]), "shard_id": list(cols[1]), "arrived_at": list(cols[2]),
                      "records": list(cols[3])}, schema=ARROW)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def msg(key, epoch):
    return b64({"subreddit": key, "ingested_epoch": epoch})


BATCHES = [
    [delivery(1, 1000, [msg("a", 600), msg("a", 899), msg("a", 900)])],
    [delivery(2, 1200, [msg("a", 610), msg("b", 20000)]), delivery(3, 1100, ["junk", msg("b", 20001)])],
    [delivery(4, 21000, [msg("b", 20001)])],
    [delivery(5, 21100, [msg("a", 620)])],
]


def _stream(spark, folder):
    return read_folder_stream(spark, folder, "delivery_log", max_files_per_trigger=1)


def _batch_counts(spark, folder):
    d = spark.read.schema(schemas.DELIVERY_LOG).parquet(folder)
    return {(r.subreddit, r.window_start): (r.comment_count, r.expiry_time)
            for r in C.window_counters(M.accepted_messages(d)).collect()}


def test_counter_versions_and_expiry(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    rows = [delivery(1, 1000, [msg("a", 600)]), delivery(2, 1200, [msg("a", 610), msg("a", 620)])]
    write_batch(src, "part-0.parquet", rows + [rows[0]], 1_000_000)
    run_until_done(running_totals.version_counters(_stream(spark, src), f"{scratch}/v", f"{scratch}/ck"))
    got = sorted((r.delivery_id, r.copy, r.comment_count, r.expiry_time) for r in running_totals.read_counter_versions(spark, f"{scratch}/v").collect())
    assert got == [(1, 1, 1, 4600), (1, 2, 2, 4600), (2, 1, 4, 4800)]
    d = spark.read.schema(schemas.DELIVERY_LOG).parquet(src)
    counters = C.window_counters(M.accepted_messages(d))
    assert C.unexpired(counters, instant(4799)).count() == 1
    assert C.unexpired(counters, instant(4800)).count() == 0
