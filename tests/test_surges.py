"""Chances of live counts, and which of them stand out among all communities."""

import math

import numpy as np
import pytest

from ratewatch import schemas
from ratewatch.operators import surges
from ratewatch.plans import serving


def tail(count, mean):
    """Term by term, from the count upwards."""
    if count <= 0:
        return 1.0
    last = int(count + mean + 40 * math.sqrt(mean + 1) + 100)
    return math.fsum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(count, last))


def stands_out(rows, communities, fdr=0.05):
    """rows: key to (window, chance)."""
    out = {}
    for key, (window, p) in rows.items():
        chances = [q for w, q in rows.values() if w == window]
        out[key] = any(q >= p and q <= fdr * sum(r <= q for r in chances) / communities for q in chances)
    return out


def test_chances():
    cases = [(k, m) for m in (1e-6, 0.3, 2.0, 40.0, 900.0) for k in (0, 1, 2, 5, 39, 40, 41, 60, 900, 1000)]
    got = surges.poisson_tail(np.array([k for k, _ in cases]), np.array([m for _, m in cases]))
    expected = [p if (p := tail(k, m)) >= 1e-300 else 0.0 for k, m in cases]
    assert got.tolist() == pytest.approx(expected, rel=1e-9, abs=0)
    assert surges.poisson_tail(np.array([0, 3]), np.array([0.0, 0.0])).tolist() == [1.0, 0.0]


def test_small_communities_need_more_than_one_comment(spark):
    base = [("tiny", 1000, 1.0), ("busy", 9000, 1200.0), ("small", 999, 1.0), ("nullrate", 2000, None)]
    base += [(f"silent{i}", 5000, 10.0) for i in range(30)]
    baseline = spark.createDataFrame([(k, t, 0, 0, 0.0, a) for k, t, a in base], schemas.BASELINE)
    counts = [("tiny", 0, 1), ("busy", 0, 180), ("tiny", 300, 5), ("busy", 300, 100), ("small", 0, 9), ("nullrate", 0, 9), ("new", 0, 9)]
    live = spark.createDataFrame(counts, "subreddit string, window_start long, comment_count long")
    got = {(r.subreddit, r.window_start): r for r in surges.significant_surges(baseline, live).collect()}
    assert {k: r.significant for k, r in got.items()} == {
        ("tiny", 0): False, ("busy", 0): True, ("tiny", 300): True, ("busy", 300): False}
    assert got["busy", 0].expected == pytest.approx(100)
    assert surges.significant_surges(baseline, live.where("false")).count() == 0


def test_surges_on_tables(spark, sf01):
    rows = serving.significant_surges(spark, sf01, min_total=20).collect()
    from ratewatch.plans.common import history_baseline

    rates = {r.subreddit: r.avg_comments_per_hour for r in history_baseline(spark, sf01).where("total_comments >= 20").collect()}
    by_key = {(r.subreddit, r.window_start): r for r in rows}
    assert len(by_key) == len(rows) > 100
    assert all(r.expected == pytest.approx(rates[r.subreddit] / 12) for r in rows)
    assert [r.p_value for r in rows] == pytest.approx([tail(r.comment_count, r.expected) for r in rows], rel=1e-9)
    expected = stands_out({k: (r.window_start, r.p_value) for k, r in by_key.items()}, len(rates))
    assert {k: r.significant for k, r in by_key.items()} == expected and len(set(expected.values())) == 2
