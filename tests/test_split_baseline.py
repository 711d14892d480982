"""Ordered split, distributed ordinals and the hourly baseline."""

import random

import pytest
from pyspark.sql import functions as F

from ratewatch import schemas
from ratewatch.operators import baseline as B
from ratewatch.operators import split as S
from ratewatch.operators.ordinal import nth_value, with_ordinal


def comments(spark, rows):
    """rows: (seq, subreddit, created_utc)."""
    full = [(seq, f"id{seq}", key, None, "u", "b", ts, "1", None, None, None, None, None, None) for seq, key, ts in rows]
    return spark.createDataFrame(full, schemas.COMMENT_LOG)


@pytest.mark.parametrize("n,ratio,history", [(10, 0.75, 7), (1, 0.75, 0), (100, 0.29, 28), (4, 1.0, 4), (5, 0.0, 0)])
def test_split_sizes(spark, n, ratio, history):
    seqs = random.Random(n).sample(range(10 * n + 5), n)
    df = comments(spark, [(s, "k", "1") for s in seqs]).repartition(3)
    point = S.split_point(df, ratio)
    assert (point.total_rows, point.history_rows, point.live_rows) == (n, history, n - history)
    labels = {r.seq: r.slice for r in S.slice_labels(df, point).collect()}
    ordered = sorted(seqs)
    assert all(labels[s] == "history" for s in ordered[:history])
    assert all(labels[s] == "live" for s in ordered[history:])
    counts = S.split_counts(df, ratio).first()
    assert (counts.total_rows, counts.history_rows, counts.live_rows) == (n, history, n - history)


def test_split_rejects_empty_input_and_bad_ratio(spark):
    empty = comments(spark, [])
    with pytest.raises(ValueError):
        S.split_point(empty, 0.75)
    with pytest.raises(ValueError):
        S.split_point(comments(spark, [(1, "k", "1")]), 1.5)
    with pytest.raises(Exception):
        S.split_counts(empty, 0.75).collect()


def test_ordinal_is_exact_on_shuffled_input(spark):
    values = random.Random(3).sample(range(100000), 2000)
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(7)
    got = {r.v: r.o for r in with_ordinal(df, [F.col("v")], "o", partitions=5).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
    assert nth_value(df, "v", 1000) == sorted(values)[999]
    assert nth_value(df, "v", 5000) is None


BASELINE_ROWS = [
    (1, "steady", "0"), (2, "steady", "3600"), (3, "steady", "7200"),
    (4, "single", "100"),
    (5, "gappy", "0"), (6, "gappy", None), (7, "gappy", "3600"),
    (8, "timeless", None), (9, "timeless", "abc"),
    (10, None, "5"),
    (11, " steady", "10"), (12, "", ""),
]


def test_baseline_vectors(spark):
    got = {r.subreddit: r for r in B.hourly_baseline(B.history_project(comments(spark, BASELINE_ROWS))).collect()}
    assert set(got) == {"steady", "single", "gappy", "timeless", " steady", ""}
    assert (got["steady"].total_comments, got["steady"].hours_covered) == (3, 2.0)
    assert got["steady"].avg_comments_per_hour == 1.4999250037498124
    assert (got["single"].hours_covered, got["single"].avg_comments_per_hour) == (0.0, 10000.0)
    assert (got["gappy"].total_comments, got["gappy"].avg_comments_per_hour) == (3, 2.9997000299970003)
    t = got["timeless"]
    assert (t.total_comments, t.earliest_ts, t.hours_covered, t.avg_comments_per_hour) == (2, None, None, None)
    assert got[""].total_comments == 1 and got[""].earliest_ts is None


def test_merge_equals_recompute(spark):
    first = comments(spark, BASELINE_ROWS[:6])
    second = comments(spark, BASELINE_ROWS[6:])
    merged = B.merge_stats(B.hourly_baseline(B.history_project(first)), B.history_project(second))
    whole = B.hourly_baseline(B.history_project(comments(spark, BASELINE_ROWS)))
    assert sorted(merged.collect()) == sorted(whole.collect())


def test_top_keys_ties_by_key(spark):
    rows = [(i, k, "1") for i, k in enumerate(["b", "a", "b", "a", "c", "é", "Z"])]
    top = B.top_keys_by_volume(B.hourly_baseline(B.history_project(comments(spark, rows))), 4).collect()
    assert [(r.rank, r.subreddit, r.total_comments) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "Z", 1), (4, "c", 1)]


def test_min_support_is_inclusive(spark):
    rows = [(i, "big", "1") for i in range(5)] + [(10 + i, "small", "1") for i in range(4)]
    kept = B.min_support_filter(B.hourly_baseline(B.history_project(comments(spark, rows))), 5).collect()
    assert [r.subreddit for r in kept] == ["big"]


@pytest.mark.parametrize("buckets", [4, 2, 4096])
def test_selection_passes_agree_with_sorting(spark, buckets):
    rnd = random.Random(buckets)
    # clustered values: a third of all rows sit in a narrow range, the rest spread far apart
    spread = {rnd.randrange(-(2**62), 2**62) for _ in range(600)}
    values = sorted(set(rnd.sample(range(10**6, 10**6 + 400), 300)) | spread | {2**63 - 1, -(2**63)})
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(5)
    ordered = sorted(values)
    for n in (1, 2, 300, 450, len(values)):
        assert nth_value(df, "v", n, buckets=buckets) == ordered[n - 1]
    assert nth_value(df, "v", len(values) + 1, buckets=buckets) is None


def test_running_total_splits_hot_groups(spark):
    from ratewatch.operators.ordinal import running_total

    rnd = random.Random(7)
    rows = [("hot", i, rnd.randint(1, 5)) for i in range(3000)] + [(f"k{i % 7}", i, 1) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, t bigint, v bigint").repartition(4)
    got = {(r.g, r.t): r.total for r in running_total(df, ["g"], ["t"], "v", "total", partitions=8).collect()}
    expected, acc = {}, {}
    for g, t, v in sorted(rows):
        acc[g] = acc.get(g, 0) + v
        expected[(g, t)] = acc[g]
    assert got == expected
