"""History jobs: project, split, baseline, stored baseline and CSV slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.operators import baseline as B
from ratewatch.operators import split as S
from ratewatch.plans.common import comments, history_baseline, log, stored_baseline
from ratewatch.session import new_workspace
from ratewatch.sources import stores
from ratewatch.sources.csv_folder import read_csv_folder, write_csv_folder


def history_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key exactly as written and numeric creation time of every keyed comment."""
    return B.history_project(comments(spark, data_dir))


def key_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, earliest and latest creation time per key over the whole export."""
    return B.key_activity_stats(B.history_project(comments(spark, data_dir)))


def hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average comments per hour per key over the whole export, recomputed in full."""
    return B.hourly_baseline(B.history_project(comments(spark, data_dir)))


def split_counts(spark: SparkSession, data_dir: str, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """Total, history and live rows of the ordered split."""
    return S.split_counts(comments(spark, data_dir), ratio)


def split_comment_log(spark: SparkSession, data_dir: str, ratio: float = defaults.SPLIT_RATIO) -> DataFrame:
    """Split the export by file position and write both slices as headered CSV folders.

    Returns ``seq`` and ``slice`` for every row; logs the total, history and live counts."""
    c = comments(spark, data_dir)
    point = S.split_point(c, ratio)
    out = new_workspace(spark, "split")
    write_csv_folder(S.history_slice(c, point), f"{out}/history")
    write_csv_folder(S.live_slice(c, point), f"{out}/live")
    log.info("split: total=%d history=%d live=%d", point.total_rows, point.history_rows, point.live_rows)
    return S.slice_labels(c, point)


def build_hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline of the history slice, stored as the baseline table; returns the stored rows
    and logs the keys with the most comments."""
    stored = stored_baseline(spark, data_dir, new_workspace(spark, "baseline"))
    top = B.top_keys_by_volume(stored, defaults.TOP_KEYS).collect()
    log.info("top keys by volume: %s", [(r.subreddit, r.total_comments) for r in top])
    return stored


def baseline_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline twice to the same table (each write replaces the last), read it back."""
    ws = new_workspace(spark, "baseline-sink")
    path = f"{ws}/baseline"
    baseline = history_baseline(spark, data_dir)
    stores.write_baseline(baseline, path)
    stores.write_baseline(baseline, path)
    return stores.read_baseline(spark, path)


def baseline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, total and hourly average read back from the stored baseline table."""
    ws = new_workspace(spark, "baseline-scan")
    stored_baseline(spark, data_dir, ws)
    return stores.baseline_scan(spark, f"{ws}/baseline")


def min_support_filter(spark: SparkSession, data_dir: str, min_total: int = defaults.MIN_TOTAL) -> DataFrame:
    """Baseline keys with at least ``min_total`` historical comments."""
    return B.min_support_filter(history_baseline(spark, data_dir), min_total)


def top_keys_by_volume(spark: SparkSession, data_dir: str, k: int = defaults.TOP_KEYS) -> DataFrame:
    """Keys with the most historical comments, no minimum applied."""
    return B.top_keys_by_volume(history_baseline(spark, data_dir), k)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as a headered CSV folder and read it back by header."""
    path = f"{new_workspace(spark, 'csv-sink')}/comments"
    c = comments(spark, data_dir)
    write_csv_folder(c, path)
    back = read_csv_folder(spark, path)
    return back.select(F.col("seq").cast("bigint").alias("seq"), *[F.col(x) for x in c.columns if x != "seq"])
