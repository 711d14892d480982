"""Connected components of a link table, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of them and itself: its larger neighbours
    (``larger``), or else itself and its smaller ones."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = links.unionByName(turned) if larger else turned
    low = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if larger:
        sides = sides.where("b > a")
        return sides.join(low, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()
    near = sides.join(low, "a").select(F.col("low").alias("a"), "b").where("a < b")
    return near.unionByName(low.select(F.col("low").alias("a"), F.col("a").alias("b"))).distinct()


def connect(links: DataFrame) -> DataFrame:
    """``links`` (a < b, both numbers) as one row per linked node: ``node`` and ``component``,
    the smallest node reachable from it (the smallest ones have no row of their own).

    Alternates the two star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until nothing changes; a long chain takes a number of rounds that grows with
    the logarithm of its length. Every round is checkpointed."""
    links = links.select("a", "b").distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
        state = seen
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
