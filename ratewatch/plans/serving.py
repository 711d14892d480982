"""Serving jobs: the trend report, its reports, the snapshot and per-run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.operators import audits as A
from ratewatch.operators import baseline as B
from ratewatch.operators import counters as C
from ratewatch.operators import messages as M
from ratewatch.operators import reports as R
from ratewatch.operators import surges
from ratewatch.operators import trends as T
from ratewatch.functions.timefmt import instant
from ratewatch.plans.common import (
    comments, configure, deliveries, history_baseline, live_counters, live_rows, log, report_instant, stored_baseline,
)
from ratewatch.plans.live import count_live_windows_exactly_once
from ratewatch.session import new_workspace
from ratewatch.sources import stores
from ratewatch.sources.tables import read_table, read_table_stream
from ratewatch.streaming import counter_store
from ratewatch.streaming import counting as S
from ratewatch.streaming import running_totals
from ratewatch.streaming.sinks import run_until_done
from ratewatch.streaming.window_table import counters_at


def _inputs(spark, data_dir, now, window_s, ttl_s, baseline=None):
    at = report_instant(deliveries(spark, data_dir), now)
    live = counters_at(spark, live_counters(spark, data_dir, window_s), at, C.current_window_start(at, window_s), ttl_s)
    base = history_baseline(spark, data_dir) if baseline is None else baseline
    return base, live, at


def trend_report(spark: SparkSession, data_dir: str, now=None, min_total: int = defaults.MIN_TOTAL,
                 threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S,
                 ttl_s: int = defaults.TTL_S) -> DataFrame:
    """Keys whose current-window rate is high against their history, TRENDING or NORMAL.

    Reads the current window's part of the live counter table, which is brought up to date first."""
    base, live, _ = _inputs(spark, data_dir, now, window_s, ttl_s)
    return T.trend_report(base, live, min_total, threshold, window_s)


def _live_from_store(spark, data_dir, ws, at, window_s, ttl_s):
    """Run the counting stream over the deliveries that arrived by ``at`` into the counter
    table of ``ws`` (a folder this run created), and read the current window's unexpired
    counters back; the window filter reaches the table scan."""
    current = C.current_window_start(at, window_s)
    stream = read_table_stream(spark, data_dir, "delivery_log").where(F.col("arrived_at") <= at)
    run_until_done(S.count_windows(stream, f"{ws}/counters", f"{ws}/checkpoint", window_s, ttl_s))
    counters = S.read_counters(spark, f"{ws}/counters", current)
    return C.unexpired(counters, at).select("subreddit", "window_start", "comment_count")


def trend_report_from_store(spark: SparkSession, data_dir: str, now=None, min_total: int = defaults.MIN_TOTAL,
                            threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S,
                            ttl_s: int = defaults.TTL_S) -> DataFrame:
    """The trend report as a serving job takes it: the counting stream keeps the counter table
    up to date (here over the deliveries arrived by ``now``), and the report reads the current
    window's counters from that table, drops expired ones and scores them against the stored
    baseline. ``now`` defaults to the latest arrival."""
    ws = new_workspace(spark, "store-report")
    base = stored_baseline(spark, data_dir, ws)
    at = report_instant(deliveries(spark, data_dir), now)
    live = _live_from_store(spark, data_dir, ws, at, window_s, ttl_s)
    return T.trend_report(base, live, min_total, threshold, window_s)


def report_on_store(spark: SparkSession, store: str, baseline: DataFrame, now, min_total: int = defaults.MIN_TOTAL,
                    threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """The trend report at ``now`` on the existing counter store ``store``; reads no deliveries."""
    at = instant(now)
    current = counter_store.read_store(spark, store).where(F.col("window_start") == C.current_window_start(at, window_s))
    return T.trend_report(baseline, C.unexpired(current, at), min_total, threshold, window_s)


def counter_store_compaction(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Record the counters' versions over the deliveries arrived by ``now`` (default: the latest
    arrival), then fold them into one row per unexpired counter. Logs how many communities the
    trend report on the folded store finds trending."""
    store = f"{new_workspace(spark, 'counter-store')}/versions"
    at = report_instant(deliveries(spark, data_dir), now)
    stream = read_table_stream(spark, data_dir, "delivery_log").where(F.col("arrived_at") <= at)
    run_until_done(running_totals.version_counters(stream, store, f"{store}-checkpoint", forget=True))
    folded = counter_store.fold_store(spark, store, at)
    report = report_on_store(spark, store, history_baseline(spark, data_dir), at)
    log.info("folded counter store: %d communities trending", R.trending_filter(report).count())
    return folded


def baseline_live_join(spark: SparkSession, data_dir: str, now=None, min_total: int = defaults.MIN_TOTAL,
                       window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Well-supported baseline keys paired with their non-zero current-window count."""
    base, live, _ = _inputs(spark, data_dir, now, window_s, defaults.TTL_S)
    return T.baseline_live_join(B.min_support_filter(base, min_total), live)


def _report(spark, data_dir):
    return trend_report(spark, data_dir)


def rank_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trend result with its rank by ratio (ties by key)."""
    return R.rank_by_ratio(_report(spark, data_dir))


def trending_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend results whose status is TRENDING."""
    return R.trending_filter(_report(spark, data_dir))


def trending_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending keys with their hourly rates, ranked by ratio."""
    return R.trending_table(_report(spark, data_dir))


def top_ratios(spark: SparkSession, data_dir: str, k: int = defaults.TOP_RATIOS) -> DataFrame:
    """The ``k`` highest ratios of the trend report, whatever their status."""
    return R.top_ratios(_report(spark, data_dir), k)


def rate_comparison(spark: SparkSession, data_dir: str, k: int = defaults.TOP_RATIOS) -> DataFrame:
    """Current and baseline hourly rates of the top-ratio keys as two series."""
    return R.rate_comparison(R.top_ratios(_report(spark, data_dir), k))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend results per status."""
    return R.status_distribution(_report(spark, data_dir))


def trend_summary(spark: SparkSession, data_dir: str, now=None, min_total: int = defaults.MIN_TOTAL,
                  threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Historical, live, normal and trending counts of one report."""
    base, live, _ = _inputs(spark, data_dir, now, window_s, defaults.TTL_S)
    # Both are counted and joined; kept as one row per community, each input is read once.
    supported, live = B.min_support_filter(base, min_total).checkpoint(), live.checkpoint()
    results = T.trend_report(supported, live, min_total, threshold, window_s)
    return R.trend_summary(supported, live, results)


def trend_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trending count banded green, yellow or red."""
    return R.alert_level(trend_summary(spark, data_dir))


def _write_snapshot(spark, data_dir, ws, now, min_total, threshold, window_s) -> str:
    """Build the report from the stored baseline table and the current window's counters,
    and write the snapshot document into ``ws`` (a folder this run created); returns its
    path."""
    base = stored_baseline(spark, data_dir, ws)
    _, live, at = _inputs(spark, data_dir, now, window_s, defaults.TTL_S, baseline=base)
    supported, live = B.min_support_filter(base, min_total), live.checkpoint()  # counted and joined
    results = T.trend_report(base, live, min_total, threshold, window_s)
    path = f"{ws}/snapshot"
    stores.write_snapshot(R.snapshot_document(supported, live, results, at, threshold), path)
    return path


def merge_trend_snapshot(spark: SparkSession, data_dir: str, now=None, min_total: int = defaults.MIN_TOTAL,
                         threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Join the stored baseline with the current window's counters, score, rank and replace
    the latest JSON snapshot; logs the normal and trending counts. Returns the snapshot."""
    path = _write_snapshot(spark, data_dir, new_workspace(spark, "serving"), now, min_total, threshold, window_s)
    snapshot = stores.read_snapshot(spark, path)
    counts = snapshot.select("trending_count", F.size("results").alias("n")).first()
    log.info("snapshot: normal=%d trending=%d", counts.n - counts.trending_count, counts.trending_count)
    return snapshot


def snapshot_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of the latest snapshot as rows with their 1-based position; a missing snapshot
    raises."""
    path = _write_snapshot(spark, data_dir, new_workspace(spark, "snapshot"), None, defaults.MIN_TOTAL,
                           defaults.THRESHOLD, defaults.WINDOW_S)
    return stores.snapshot_rows(stores.read_snapshot(spark, path))


def trend_reports_for_runs(spark: SparkSession, data_dir: str, ttl_s: int = defaults.TTL_S) -> DataFrame:
    """The trend report of every recorded serving invocation, at its own instant and parameters."""
    configure(spark)
    runs = read_table(spark, data_dir, "report_runs")
    accepted = M.accepted_messages(deliveries(spark, data_dir), positions=False)
    return T.trend_reports_for_runs(history_baseline(spark, data_dir), accepted, runs, ttl_s)


def stream_trend_report(spark: SparkSession, data_dir: str, min_total: int = defaults.MIN_TOTAL,
                        threshold: float = defaults.THRESHOLD, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Every live window of every well-supported key scored as counts stream in."""
    ws = new_workspace(spark, "trend-stream")
    base = stored_baseline(spark, data_dir, ws)
    stream = read_table_stream(spark, data_dir, "delivery_log")
    q = S.score_stream(stream, base, f"{ws}/scores", f"{ws}/checkpoint", min_total, threshold, window_s)
    run_until_done(q)
    return S.read_scored(spark, f"{ws}/scores")


def trending_streaks(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S) -> DataFrame:
    """Runs of consecutive windows in which a key stayed TRENDING."""
    return A.trending_streaks(stream_trend_report(spark, data_dir, window_s=window_s), window_s)


def trend_drivers(spark: SparkSession, data_dir: str, window_s: int = defaults.WINDOW_S, **settings) -> DataFrame:
    """How many people are behind each trending window and who wrote most; ``settings`` are
    those of :func:`stream_trend_report`."""
    scored = stream_trend_report(spark, data_dir, window_s=window_s, **settings)
    return A.trend_drivers(scored, M.authored_messages(deliveries(spark, data_dir), window_s))


def significant_surges(spark: SparkSession, data_dir: str, min_total: int = defaults.MIN_TOTAL,
                       window_s: int = defaults.WINDOW_S, fdr: float = 0.05) -> DataFrame:
    """Every live count tested against its community's baseline, to tell real surges from chance.
    Messages count once, however often they were delivered."""
    base = stored_baseline(spark, data_dir, new_workspace(spark, "surges"))
    counters = count_live_windows_exactly_once(spark, data_dir, window_s)
    return surges.significant_surges(base, counters, min_total, window_s, fdr)


def backtest_report_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recorded report setting would have said about the comments of the live slice."""
    held_out = B.history_project(live_rows(spark, data_dir))
    return T.backtest_settings(history_baseline(spark, data_dir), held_out, read_table(spark, data_dir, "report_runs"))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys with history only, live messages only, or both."""
    accepted = M.valid_messages(deliveries(spark, data_dir), positions=False)
    return A.key_coverage(history_baseline(spark, data_dir), accepted)


def key_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that differ only by case or surrounding white space, per source."""
    history = B.history_project(comments(spark, data_dir))
    live = M.valid_messages(deliveries(spark, data_dir), positions=False)
    return A.key_variant_audit(history, live)
