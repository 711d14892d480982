"""Exact 1-based positions under a total order, without a single-partition window.

Rows are range-partitioned on the order and sorted inside each partition; a row's position in
its partition comes from ``monotonically_increasing_id`` and the partition's offset from the
counts of the partitions before it (one small row per partition, broadcast back). The tagged
rows are checkpointed so both uses see the same partition assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """``df`` with a ``name`` column holding each row's 1-based position under ``order``.

    ``order`` must be a total order (ties broken), or positions among ties are arbitrary."""
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    # One row per partition: the size of this side is bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_idx") + F.lit(1)).cast("bigint"))
        .drop("_pid", "_idx", "_off")
    )


_BUCKETS = 4096


def value_stats(df: DataFrame, column: str):
    """(rows, smallest, largest) of the non-null values of ``column`` in one aggregation."""
    row = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi")
    ).first()
    return int(row.n), row.lo, row.hi


def nth_value(df: DataFrame, column: str, n: int, buckets: int = _BUCKETS, stats=None):
    """The value at position ``n`` (1-based) in ascending order of the integer ``column``,
    which must be unique; None when there are fewer than ``n`` rows. ``stats`` are those of
    :func:`value_stats`, if known.

    Distributed selection without moving rows: each pass counts the rows of the remaining
    value range per equal-width bucket (a partial aggregation that returns at most
    ``buckets`` small rows) and narrows the range to the bucket holding position ``n``, until
    one value is left. Every pass reads only ``column`` and its range filter reaches the scan.
    A 64-bit range needs at most six passes; dense keys need two or three."""
    if n <= 0:
        return None
    count, lo, hi = stats or value_stats(df, column)
    if count < n:
        return None
    values, rank = df.select(F.col(column).alias("v")), int(n)
    while hi > lo:
        width = -(-(hi - lo + 1) // buckets)
        # exact integer bucket index; the offset may exceed the 64-bit range
        bucket = F.expr(
            f"(cast(v as decimal(20,0)) - cast('{lo}' as decimal(20,0))) div cast('{width}' as decimal(20,0))"
        )
        hist = values.where(F.col("v").between(lo, hi)).groupBy(bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        for row in sorted(hist, key=lambda r: r.b):
            if row.c >= rank:
                lo, hi = row.lo, row.hi
                break
            rank -= row.c
    return lo


def running_total(df: DataFrame, groups: list[str], order: list[str], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = the running sum of ``value`` within each group in ``order``
    (which must break ties), computed in parallel even when one group holds most rows.

    Rows are range-partitioned on (groups, order), so a hot group spreads over many
    partitions. Each partition sums its part of a group locally; a group's offset in a
    partition is the total of the same group in the partitions before it, taken from a small
    table with one row per (partition, group) piece. The tagged rows are checkpointed so every
    use sees the same partition assignment."""
    keys = [F.col(c) for c in groups + order]
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *keys)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value).over(local_w))
    pieces = tagged.groupBy("_pid", *groups).agg(F.sum(value).alias("_piece"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("_pid", *groups, F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, ["_pid", *groups])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
