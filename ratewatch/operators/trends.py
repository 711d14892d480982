"""Baseline/live join, scoring and the trend report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.functions.scoring import activity_ratio, hourly_extrapolation, trend_status
from ratewatch.functions.timefmt import epoch_seconds, epoch_seconds_floor
from ratewatch.functions.windows import window_floor
from ratewatch.operators.baseline import min_support_filter

RESULT_COLUMNS = ["subreddit", "current_5min", "current_per_hour", "baseline_per_hour", "ratio", "status"]


def baseline_live_join(supported: DataFrame, live: DataFrame) -> DataFrame:
    """Keys present in both, with a non-zero live count; keys compared exactly.

    Both sides hold one row per key, so hot keys cannot skew this join."""
    nonzero = live.where(F.col("comment_count") >= 1).select(
        "subreddit", F.col("comment_count").alias("current_5min")
    )
    return supported.join(nonzero, "subreddit", "inner").select(
        "subreddit", "total_comments", "avg_comments_per_hour", "current_5min"
    )


def score(joined: DataFrame, window_s=defaults.WINDOW_S, threshold=defaults.THRESHOLD) -> DataFrame:
    """Hourly extrapolation, ratio to the baseline and status of each joined key."""
    current = hourly_extrapolation(F.col("current_5min"), window_s)
    scored = joined.withColumn("current_per_hour", current).withColumn(
        "baseline_per_hour", F.col("avg_comments_per_hour")
    )
    scored = scored.withColumn("ratio", activity_ratio(F.col("current_per_hour"), F.col("baseline_per_hour")))
    return scored.withColumn("status", trend_status(F.col("ratio"), threshold))


def trend_report(baseline: DataFrame, live: DataFrame, min_total: int = defaults.MIN_TOTAL,
                 threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Keys with enough history and a live count, scored against their hourly baseline."""
    joined = baseline_live_join(min_support_filter(baseline, min_total), live)
    return score(joined, window_s, threshold).select(*RESULT_COLUMNS)


def run_parameters(runs: DataFrame) -> DataFrame:
    """Serving invocations with defaults filled in and their current window."""
    p = runs.select(
        "run_id", "run_at",
        F.coalesce("min_total", F.lit(defaults.MIN_TOTAL)).cast("bigint").alias("min_total"),
        F.coalesce("threshold", F.lit(defaults.THRESHOLD)).cast("double").alias("threshold"),
        F.coalesce("window_s", F.lit(defaults.WINDOW_S)).cast("bigint").alias("window_s"),
    )
    return p.withColumn("now_s", epoch_seconds(F.col("run_at"))).withColumn(
        "run_window", window_floor(F.col("now_s"), F.col("window_s"))
    )


def trend_reports_for_runs(baseline: DataFrame, accepted: DataFrame, runs: DataFrame,
                           ttl_s: int = defaults.TTL_S, bucket_s: int = defaults.WINDOW_S) -> DataFrame:
    """The trend report of every run, each at its own instant with its own parameters.

    Messages are matched to the runs whose current window holds them through an equi-join on
    a fixed time bucket: each run lists the buckets its window covers, each message has one
    bucket, and the exact window and arrival conditions are checked after the join."""
    params = run_parameters(runs)
    g = F.lit(int(bucket_s))
    run_buckets = params.withColumn(
        "bucket",
        F.explode(F.sequence(
            F.floor(F.col("run_window") / g),
            F.ceil((F.col("run_window") + F.col("window_s")) / g) - 1,
        )),
    )
    msgs = accepted.select("subreddit", "epoch", "arrived_at").withColumn("bucket", F.floor(F.col("epoch") / g))
    matched = msgs.join(run_buckets, "bucket").where(
        (window_floor(F.col("epoch"), F.col("window_s")) == F.col("run_window"))
        & (F.col("arrived_at") <= F.col("run_at"))
    )
    counters = matched.groupBy("run_id", "subreddit").agg(
        F.count(F.lit(1)).alias("current_5min"), F.max("arrived_at").alias("_last")
    )
    live = counters.join(params, "run_id").where(
        (epoch_seconds_floor(F.col("_last")) + F.lit(int(ttl_s))).cast("double") > F.col("now_s")
    )
    joined = live.join(
        baseline.select("subreddit", "total_comments", "avg_comments_per_hour"), "subreddit"
    ).where(F.col("total_comments") >= F.col("min_total"))
    scored = score(joined, F.col("window_s"), F.col("threshold"))
    return scored.select("run_id", *RESULT_COLUMNS)


def score_windows(counters: DataFrame, baseline: DataFrame, min_total: int = defaults.MIN_TOTAL,
                  threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Every counter (any window) of a well-supported key, scored against its baseline."""
    supported = min_support_filter(baseline, min_total)
    joined = counters.select("subreddit", "window_start", F.col("comment_count").alias("current_5min")).join(
        supported, "subreddit"
    )
    return score(joined, window_s, threshold).select(
        "subreddit", "window_start", "current_5min", "current_per_hour", "baseline_per_hour", "ratio", "status"
    )


def backtest_settings(baseline: DataFrame, held_out: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: the windows of ``held_out`` comments that its settings score, those that they call
    TRENDING, and the keys among these.

    Comments are counted once per window length; the distinct lengths, a handful of settings, go
    through the driver. Windows of a key with equal counts score alike, so only how many there
    are of each count meets the settings, and equal settings are tried once."""
    setting = ["min_total", "threshold", "window_s"]
    params = run_parameters(runs).where(F.col("window_s") >= 1).select("run_id", *setting)
    lengths = [row.window_s for row in params.select("window_s").distinct().collect()]
    seconds = held_out.where(F.col("created_ts").isNotNull()).groupBy("subreddit", "created_ts").agg(
        F.count(F.lit(1)).alias("n"))
    sized = seconds.withColumn("window_s", F.explode(F.array(*map(F.lit, lengths)).cast("array<bigint>")))
    windows = sized.groupBy(
        "subreddit", "window_s", window_floor(F.col("created_ts"), F.col("window_s")).alias("window_start")
    ).agg(F.sum("n").alias("current_5min")).where(F.col("window_start").isNotNull())
    alike = windows.groupBy("subreddit", "window_s", "current_5min").agg(F.count(F.lit(1)).alias("windows"))
    joined = alike.join(baseline, "subreddit").join(params.select(*setting).distinct(), "window_s").where(
        F.col("total_comments") >= F.col("min_total"))
    trending = F.when(F.col("status") == defaults.TRENDING, F.col("windows")).otherwise(0)
    per_key = score(joined, F.col("window_s"), F.col("threshold")).groupBy(*setting, "subreddit").agg(
        F.sum("windows").alias("scored"), F.sum(trending).alias("trending"))
    figures = per_key.groupBy(*setting).agg(
        F.sum("scored").alias("scored"), F.sum("trending").alias("trending"),
        F.count_if(F.col("trending") > 0).alias("trending_subreddits"))
    return params.join(figures, setting, "left").select(
        "run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("scored", "trending", "trending_subreddits")])
