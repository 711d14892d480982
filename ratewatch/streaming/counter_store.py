"""The lasting counter store: versions of counters, folded now and then into one row each.

A stream writes the versions of each micro-batch to ``<store>/batch_id=<id>``. Folding writes one
row per live counter to a new folder under ``<store>-folded``, named for the last batch in it. A
fold counts once its write has finished, and readers then skip the versions that it replaces. So a
run that fails leaves the store as it was. Replaced folders are never deleted here; a storage
lifecycle rule can remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewatch.operators.counters import unexpired
from ratewatch.session import finished_writes
from ratewatch.streaming.sinks import read_versions

VERSION = "delivery_id bigint, copy int, subreddit string, window_start bigint, comment_count bigint, expiry_time bigint, added bigint"
FOLDED = "subreddit string, window_start bigint, comment_count bigint, expiry_time bigint, versions bigint"


def _newest_fold(spark: SparkSession, store: str) -> tuple[int, int, str | None]:
    """Number of the newest finished fold, the last batch in it and its folder; (0, -1, None)
    without one."""
    names = finished_writes(spark, f"{store}-folded")
    folds = [(*map(int, name.split("_")[:2]), f"{store}-folded/{name}") for name in names]
    return max(folds, default=(0, -1, None))


def last_folded_batch(spark: SparkSession, store: str) -> int:
    """The last micro-batch whose versions are folded; -1 when none is."""
    return _newest_fold(spark, store)[1]


def versions_since_fold(spark: SparkSession, store: str) -> DataFrame:
    """Every counter version, with its ``batch_id``, that no fold has replaced."""
    if not finished_writes(spark, store):
        return spark.createDataFrame([], f"{VERSION}, batch_id bigint")
    versions = read_versions(spark, store, StructType.fromDDL(VERSION))
    return versions.where(F.col("batch_id") > last_folded_batch(spark, store))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current row of each counter, and of how many stored rows it is the sum (``versions``).

    A counter is the sum of what was added since the last fold and what that fold kept."""
    columns = ["subreddit", "window_start", "comment_count", "expiry_time"]
    rows = versions_since_fold(spark, store).withColumn("comment_count", F.col("added")).select(*columns)
    folded = _newest_fold(spark, store)[2]
    if folded:
        rows = rows.unionByName(spark.read.schema(FOLDED).parquet(folded).select(*columns))
    return rows.groupBy("subreddit", "window_start").agg(
        F.sum("comment_count").alias("comment_count"), F.max("expiry_time").alias("expiry_time"),
        F.count(F.lit(1)).alias("versions"),
    )


def fold_store(spark: SparkSession, store: str, now: Column) -> DataFrame:
    """Replace the stored versions by one row per counter that is unexpired at ``now``; returns
    the store's rows. Run it between two runs of the stream, not during one."""
    fold, upto, _ = _newest_fold(spark, store)
    batches = [int(name.split("=")[1]) for name in finished_writes(spark, store)]
    path = f"{store}-folded/{fold + 1}_{max([upto, *batches])}_{uuid.uuid4().hex[:12]}"
    unexpired(read_store(spark, store), now).sortWithinPartitions("window_start").write.parquet(path)
    return spark.read.schema(FOLDED).parquet(path)
