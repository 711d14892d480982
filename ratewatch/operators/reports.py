"""Reports over trend results: ranks, filters, summaries, distributions and the snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch import defaults, schemas
from ratewatch.functions.scoring import trend_level
from ratewatch.functions.timefmt import utc_label
from ratewatch.operators.ordinal import with_ordinal

def by_ratio() -> list[Column]:
    """Ratio descending, then key ascending (UTF-8 byte order)."""
    return [F.desc("ratio"), F.asc("subreddit")]


def rank_by_ratio(results: DataFrame) -> DataFrame:
    """All results with ``rank`` 1..n by ratio descending, ties by key ascending."""
    ranked = with_ordinal(results, by_ratio(), "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "subreddit", "ratio", "status")


def trending_filter(results: DataFrame) -> DataFrame:
    """Results whose status is TRENDING."""
    return results.where(F.col("status") == F.lit(defaults.TRENDING))


def trending_table(results: DataFrame) -> DataFrame:
    """Trending keys ranked by ratio, without the raw count and the status."""
    ranked = with_ordinal(trending_filter(results), by_ratio(), "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "subreddit", "current_per_hour", "baseline_per_hour", "ratio"
    )


def top_ratios(results: DataFrame, k: int = defaults.TOP_RATIOS) -> DataFrame:
    """The ``k`` highest ratios, whatever their status."""
    top = results.orderBy(*by_ratio()).limit(int(k))
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*by_ratio())).alias("rank"),
        "subreddit", "ratio", "status", "current_per_hour", "baseline_per_hour",
    )


def rate_comparison(top: DataFrame) -> DataFrame:
    """Current and baseline hourly rates as two series (two rows per key)."""
    return top.select("rank", "subreddit", "current_per_hour", "baseline_per_hour").unpivot(
        ["rank", "subreddit"], ["current_per_hour", "baseline_per_hour"], "series", "per_hour"
    )


def status_distribution(results: DataFrame) -> DataFrame:
    """Keys per status that occurs, largest first."""
    return results.groupBy("status").agg(F.count(F.lit(1)).alias("keys")).orderBy(F.desc("keys"), F.asc("status"))


def _tagged(supported: DataFrame, live: DataFrame, results: DataFrame) -> DataFrame:
    """One tagged row per historical key, live key and result, for single-pass summaries."""
    result_struct = F.struct(*[F.col(f.name) for f in schemas.TREND_RESULT.fields])
    empty = F.lit(None).cast(schemas.TREND_RESULT)
    h = supported.select(F.lit("historical").alias("kind"), empty.alias("r"))
    lv = live.select(F.lit("live").alias("kind"), empty.alias("r"))
    rs = results.select(F.lit("result").alias("kind"), result_struct.alias("r"))
    return h.unionByName(lv).unionByName(rs)


def trend_summary(supported: DataFrame, live: DataFrame, results: DataFrame) -> DataFrame:
    """Historical (after the minimum, before the join), live (before the join), normal and
    trending counts, in one aggregate over the tagged rows."""
    t = _tagged(supported, live, results)
    return t.agg(
        F.count_if(F.col("kind") == "historical").cast("bigint").alias("historical_subreddits"),
        F.count_if(F.col("kind") == "live").cast("bigint").alias("live_subreddits"),
        F.count_if(F.col("r.status") == defaults.NORMAL).cast("bigint").alias("normal_count"),
        F.count_if(F.col("r.status") == defaults.TRENDING).cast("bigint").alias("trending_count"),
    )


def alert_level(summary: DataFrame) -> DataFrame:
    """The trending count of a summary with its green/yellow/red level."""
    return summary.select("trending_count", trend_level(F.col("trending_count")).alias("level"))


def snapshot_document(supported: DataFrame, live: DataFrame, results: DataFrame, now: Column,
                      threshold: float = defaults.THRESHOLD) -> DataFrame:
    """One row: the summary fields and every result ordered by ratio, then key.

    The document nests all results in one row by design; it suits up to a few hundred
    thousand keys. For more, serve the flat results table and the summary instead."""
    t = _tagged(supported, live, results)
    keyed = F.when(
        F.col("kind") == "result", F.struct((-F.col("r.ratio")).alias("k1"), F.col("r.subreddit").alias("k2"), F.col("r").alias("r"))
    )
    doc = t.agg(
        F.count_if(F.col("kind") == "historical").cast("bigint").alias("historical_subreddits"),
        F.count_if(F.col("kind") == "live").cast("bigint").alias("live_subreddits"),
        F.count_if(F.col("r.status") == defaults.TRENDING).cast("bigint").alias("trending_count"),
        F.collect_list(keyed).alias("_items"),
    )
    return doc.select(
        utc_label(now).alias("generated_at"),
        "historical_subreddits", "live_subreddits", "trending_count",
        F.lit(float(threshold)).alias("threshold"),
        F.transform(F.sort_array(F.col("_items")), lambda x: x["r"]).alias("results"),
    )
