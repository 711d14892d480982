"""Idempotent micro-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


class VersionedSink:
    """``foreachBatch`` target writing each batch's rows under ``<path>/batch_id=<id>``.

    ``transform(batch_df, batch_id)`` may reshape the batch first (for example join it with a
    static table), or return None to write nothing."""

    def __init__(self, path: str, transform: Callable[[DataFrame, int], DataFrame | None] | None = None,
                 sort_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.transform = transform
        self.sort_by = sort_by or []

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        out = batch_df if self.transform is None else self.transform(batch_df, batch_id)
        if out is None:
            return
        if self.sort_by:
            # sorted files carry tight min/max statistics, so readers of one window skip the rest
            out = out.sortWithinPartitions(*self.sort_by)
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")


def versions_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])


def read_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every version written by a :class:`VersionedSink`, with its ``batch_id``."""
    return spark.read.schema(versions_schema(schema)).parquet(path)


def latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the highest ``batch_id`` per key."""
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    row = F.struct(*values)
    return versions.groupBy(*keys).agg(F.max_by(row, F.col("batch_id")).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in values]
    )


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; a failed query raises."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
