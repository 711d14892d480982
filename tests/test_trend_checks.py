"""Who is behind a trend, how settings do on held-out comments, and estimated top keys."""

from pyspark.sql import functions as F

from ratewatch import schemas
from ratewatch.operators import sketches as K
from ratewatch.operators import trends as T
from ratewatch.plans import serving
from tests.helpers import at


def test_trend_drivers_on_tables(spark, sf01):
    rows = serving.trend_drivers(spark, sf01, min_total=1).collect()
    assert rows and all(r.top_author_messages <= r.messages for r in rows)


def test_backtest_counts_windows_per_setting(spark):
    base = spark.createDataFrame([("a", 2000, 0, 0, 0.0, 12.0), ("b", 50, 0, 0, 0.0, 1.0)], schemas.BASELINE)
    times = [("a", 0), ("a", 1), ("a", 299), ("a", 300), ("a", None), ("b", -1), ("b", 5), ("new", 5)]
    held_out = spark.createDataFrame(times, "subreddit string, created_ts bigint")
    runs = spark.createDataFrame(
        [(1, at(0), None, None, None), (2, at(9), 1000, 2.0, 300), (3, at(0), 1, 1.0, 600), (4, at(0), 9999, 1.0, 300),
         (5, at(0), 1, 1.0, 0)], "run_id bigint, run_at timestamp, min_total bigint, threshold double, window_s bigint")
    got = sorted(map(tuple, T.backtest_settings(base, held_out, runs).collect()))
    # 3 comments in 300 s are 36 an hour, three times the baseline of a; one is 12 an hour
    assert got == [(1, 2, 1, 1), (2, 2, 1, 1), (3, 3, 3, 2), (4, 0, 0, 0)]
    assert all(r.scored == 0 for r in T.backtest_settings(base, held_out.limit(0), runs).collect())


def test_top_keys_estimate_stays_in_bounds_with_many_keys(spark):
    n, k = 400_000, 20
    keys = spark.range(n).select(F.when(F.col("id") % 4 == 0, F.col("id") % 100).otherwise(F.col("id")).cast("string").alias("subreddit"))
    exact = {r.subreddit: r["count"] for r in keys.groupBy("subreddit").count().where("count > 100").collect()}
    got = K.top_keys_estimate(keys, k).collect()
    assert len(got) == k
    assert all(exact[r.subreddit] <= r.est_count <= exact[r.subreddit] + 0.001 * n for r in got)
