"""Top keys from stored daily summaries against exact counts."""

import collections

import pytest

from ratewatch.operators import baseline as B
from ratewatch.operators import sketches as K
from ratewatch.plans import profiles
from ratewatch.plans.common import comments

DAY = 86_400


def _exact(rows, days):
    for last in sorted({t // DAY * DAY for _, t in rows}):
        yield last, collections.Counter(k for k, t in rows if last - (days - 1) * DAY <= t < last + DAY)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_top_keys_are_within_the_stated_error(spark, data_root, tables):
    data = f"{data_root}/{tables}"
    rows = [(r.subreddit, r.created_ts) for r in B.history_project(comments(spark, data)).collect()
            if r.created_ts is not None and r.created_ts > -2**63 + DAY]
    found = collections.defaultdict(dict)
    for r in profiles.rolling_top_communities(spark, data).collect():
        found[r.day][r.subreddit] = r.est_count
    periods = dict(_exact(rows, 7))
    assert found.keys() == periods.keys() and len(found) > 20
    for day, counts in periods.items():
        slack, got = 0.001 * counts.total(), found[day]
        least = sorted(counts.values(), reverse=True)[19] if len(counts) > 19 else 0
        assert len(got) == min(20, len(counts))
        assert all(abs(n - counts[k]) <= slack and counts[k] >= least - 2 * slack for k, n in got.items())
        assert {k for k, n in counts.items() if n > least + 2 * slack} <= got.keys()


def test_loads_add_up_and_few_tracked_keys_keep_the_bound(spark, scratch):
    rows = [(f"k{i % 97 if i % 3 else 0}", i % 5 * DAY + i) for i in range(6000)]
    for n in (0, 1, 1):  # the second load runs twice
        part = spark.createDataFrame(rows[n * 2500:(n + 1) * 2500 + n * 1000], "subreddit string, created_ts long")
        profiles.add_to_summaries(part, scratch, str(n))
    top = K.top_keys_between(spark.read.parquet(scratch), DAY, 3 * DAY, k=2).collect()
    exact = collections.Counter(k for k, t in rows if DAY <= t < 4 * DAY).most_common(2)
    assert top[0].asDict() == {"subreddit": "k0", "est_count": exact[0][1]} and top[1].est_count == exact[1][1]
    small = K.daily_summaries(spark.createDataFrame(rows, "subreddit string, created_ts long"), tracked=40)
    assert K.top_keys_between(small, 0, 9 * DAY, k=1, tracked=40).first().subreddit == "k0"
