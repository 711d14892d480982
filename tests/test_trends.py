"""Scoring, join, summaries, ranks and the snapshot on small tables."""

from pyspark.sql import functions as F

from ratewatch import schemas
from ratewatch.functions.timefmt import instant
from ratewatch.operators import baseline as B
from ratewatch.operators import reports as R
from ratewatch.operators import trends as T


def baseline(spark, rows):
    """rows: (key, total, avg)."""
    return spark.createDataFrame([(k, t, 0, 0, 0.0, a) for k, t, a in rows], schemas.BASELINE)


def live(spark, rows):
    return spark.createDataFrame([(k, 600, c) for k, c in rows], "subreddit string, window_start bigint, comment_count bigint")


BASE = [("rising", 5000, 21.6), ("boundary", 1000, 24.0), ("busy", 5000, 5267.0), ("zero", 5000, 0.0),
        ("small", 999, 1.0), ("silent", 5000, 10.0), ("nullrate", 2000, None)]
LIVE = [("rising", 4), ("boundary", 4), ("busy", 72), ("zero", 3), ("small", 9), ("new", 50), ("nullrate", 1),
        ("silent", 0)]


def test_report_vectors(spark):
    b, lv = baseline(spark, BASE), live(spark, LIVE)
    got = {r.subreddit: r for r in T.trend_report(b, lv).collect()}
    assert set(got) == {"rising", "boundary", "busy", "zero", "nullrate"}
    assert got["boundary"].ratio == 2.0 and got["boundary"].status == "TRENDING"
    assert got["rising"].status == "TRENDING" and got["busy"].status == "NORMAL"
    assert got["zero"].ratio == 0.0 and got["nullrate"].ratio == 0.0 and got["nullrate"].baseline_per_hour is None
    summary = R.trend_summary(B.min_support_filter(b), lv, T.trend_report(b, lv)).first()
    assert summary.asDict() == {"historical_subreddits": 6, "live_subreddits": 8, "normal_count": 3, "trending_count": 2}


def test_window_length_scales_rate(spark):
    got = T.trend_report(baseline(spark, BASE), live(spark, LIVE), window_s=60).where("subreddit = 'rising'").first()
    assert got.current_5min == 4 and got.current_per_hour == 240.0


def test_empty_inputs_give_zero_counts(spark):
    b = baseline(spark, BASE)
    lv = live(spark, [])
    results = T.trend_report(b, lv)
    assert results.count() == 0
    s = R.trend_summary(B.min_support_filter(b), lv, results).first()
    assert (s.live_subreddits, s.normal_count, s.trending_count) == (0, 0, 0)
    doc = R.snapshot_document(B.min_support_filter(b), lv, results, instant(0)).first()
    assert doc.results == [] and doc.trending_count == 0 and doc.generated_at == "1970-01-01 00:00:00 UTC"


def test_ranks_break_ties_by_key(spark):
    rows = [("b", 1, 2.0, 1.0, 2.0, "TRENDING"), ("a", 1, 2.0, 1.0, 2.0, "TRENDING"), ("c", 1, 1.0, 1.0, 1.0, "NORMAL"),
            ("é", 1, 3.0, 1.0, 3.0, "TRENDING"), ("Z", 1, 2.0, 1.0, 2.0, "TRENDING")]
    res = spark.createDataFrame(rows, schemas.TREND_RESULT)
    ranked = [(r.rank, r.subreddit) for r in R.rank_by_ratio(res).orderBy("rank").collect()]
    assert ranked == [(1, "é"), (2, "Z"), (3, "a"), (4, "b"), (5, "c")]
    assert [r.subreddit for r in R.top_ratios(res, 2).orderBy("rank").collect()] == ["é", "Z"]
    assert [r.rank for r in R.trending_table(res).orderBy("rank").collect()] == [1, 2, 3, 4]
    dist = {r.status: r.keys for r in R.status_distribution(res).collect()}
    assert dist == {"TRENDING": 4, "NORMAL": 1}
    doc = R.snapshot_document(res.select("subreddit"), res.select("subreddit"), res, instant(0)).first()
    assert [x.subreddit for x in doc.results] == ["é", "Z", "a", "b", "c"]


def test_rate_comparison_keeps_null_baselines(spark):
    res = spark.createDataFrame([("a", 1, 12.0, None, 0.0, "NORMAL")], schemas.TREND_RESULT)
    rows = {(r.series, r.per_hour) for r in R.rate_comparison(R.top_ratios(res)).collect()}
    assert rows == {("current_per_hour", 12.0), ("baseline_per_hour", None)}


def test_runs_match_single_reports(spark):
    from ratewatch.functions.windows import window_floor

    msgs = [("hot", 610.0 + i, 700.0 + i) for i in range(6)] + [("hot", 910.0, 911.0), ("cold", 620.0, 3000.0)]
    acc = spark.createDataFrame(msgs, "subreddit string, epoch double, arr double").select(
        "subreddit", "epoch", F.timestamp_seconds("arr").alias("arrived_at")
    ).withColumn("window_start", window_floor(F.col("epoch"), 300))
    b = baseline(spark, [("hot", 100, 10.0), ("cold", 100, 10.0)])
    runs = spark.createDataFrame(
        [(1, 899.0, 50, None, None), (2, 705.0, None, 1.0, 600), (3, 899.0, 50, None, 60), (4, 5000.0, 50, None, None)],
        "run_id bigint, t double, min_total bigint, threshold double, window_s bigint",
    ).select("run_id", F.timestamp_seconds("t").alias("run_at"), "min_total", "threshold", "window_s")
    got = {(r.run_id, r.subreddit): r.current_5min for r in T.trend_reports_for_runs(b, acc, runs).collect()}
    # run 2 has no key above the default minimum, run 3's one-minute window and run 4's window are empty
    assert got == {(1, "hot"): 6}


def test_reports_without_deliveries_are_empty(spark, scratch, sf01):
    from ratewatch.plans import serving

    spark.read.parquet(f"{sf01}/comment_log.parquet").write.parquet(f"{scratch}/comment_log.parquet")
    spark.createDataFrame([], schemas.DELIVERY_LOG).write.parquet(f"{scratch}/delivery_log.parquet")
    assert serving.trend_report(spark, scratch).count() == 0
    snap = serving.merge_trend_snapshot(spark, scratch).first()
    assert snap.results == [] and snap.trending_count == 0 and snap.live_subreddits == 0
