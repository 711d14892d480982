"""The baseline table, the JSON snapshot and the message folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewatch import schemas


def write_baseline(baseline: DataFrame, path: str) -> None:
    """Replace the baseline table at ``path`` (unpartitioned Parquet)."""
    baseline.select(*[f.name for f in schemas.BASELINE.fields]).write.mode("overwrite").parquet(path)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """The stored baseline with its declared schema."""
    return spark.read.schema(schemas.BASELINE).parquet(path)


def baseline_scan(spark: SparkSession, path: str) -> DataFrame:
    """Key, total and hourly average of the stored baseline, typed."""
    return read_baseline(spark, path).select("subreddit", "total_comments", "avg_comments_per_hour")


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Replace the latest snapshot at ``path`` (a folder holding one JSON document)."""
    snapshot.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot document; a missing snapshot raises."""
    return spark.read.schema(schemas.SNAPSHOT).json(path)


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """One row per element of ``results``: its 1-based position and the six fields."""
    return snapshot.select(F.posexplode("results").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("bigint").alias("position"),
        *[F.col(f"r.{f.name}").alias(f.name) for f in schemas.TREND_RESULT.fields],
    )


def write_messages(messages: DataFrame, path: str, shards: int | None = None) -> None:
    """Write messages (``partition_key``, ``value``, ...) as JSON lines, replacing earlier
    output. The messages of a key sit together, in ``seq`` order when present; those of a busy key
    fill several files in a row."""
    order = ["partition_key"] + (["seq"] if "seq" in messages.columns else [])
    routed = messages.repartitionByRange(shards, *order) if shards else messages.repartitionByRange(*order)
    routed.sortWithinPartitions(*order).write.mode("overwrite").json(path)
