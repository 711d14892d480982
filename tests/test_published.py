"""Uploaded files published by one stream and counted by a second one. The small files are made up."""

import collections
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewatch.operators import ingest as I
from ratewatch.plans import uploads
from ratewatch.sources.tables import read_folder_stream
from ratewatch.streaming import published
from ratewatch.streaming.figures import BatchFigures, read_figures
from ratewatch.streaming.sinks import run_until_done
from tests.helpers import at


def _upload(folder, n, second, text):
    table = pa.table({"file_id": [n], "path": [f"{n}.csv"], "uploaded_at": pa.array([at(second)], pa.timestamp("us", "UTC")),
                      "content": [text.encode()]})
    pq.write_table(table, f"{folder}/{n}.parquet")
    os.utime(f"{folder}/{n}.parquet", (1_000_000 + n, 1_000_000 + n))


def _forget_last_commit(checkpoint):
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counts_equal_the_records_of_all_uploads(spark, data_root, tables):
    data = f"{data_root}/{tables}"
    uploaded = {r.file_id: r.uploaded_at.timestamp() for r in uploads._files(spark, data).select("file_id", "uploaded_at").collect()}
    records = I.accepted_rows(uploads.csv_scan(spark, data)).select("file_id", "subreddit").collect()
    expected = {}
    for r in records:
        key = "unknown" if r.subreddit is None else r.subreddit.strip()
        if key:
            second = int(uploaded[r.file_id])
            n, expiry = expected.get((key, second // 300 * 300), (0, 0))
            expected[key, second // 300 * 300] = n + 1, max(expiry, second + 3600)
    found = uploads.count_uploads_live(spark, data).collect()
    assert {(r.subreddit, r.window_start): (r.comment_count, r.expiry_time) for r in found} == expected and expected


def test_figures_of_every_batch_are_kept(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for n in range(130):  # more than a running query shows
        _upload(f"{scratch}/in", n, 1000 + n, "subreddit\n" + "a\n" * (n % 3))
    files = read_folder_stream(spark, f"{scratch}/in", "upload_files", max_files_per_trigger=1)
    with BatchFigures(spark, f"{scratch}/figures") as figures:
        query = run_until_done(published.publish_files(files, f"{scratch}/out", f"{scratch}/ck"))
        figures.wait_for(query)
    kept = read_figures(spark, f"{scratch}/figures").orderBy("batch_id").collect()
    assert [(r.batch_id, r.figures["sent"]) for r in kept] == [(n, n % 3) for n in range(130)]
    assert len(query.recentProgress) < 130
