"""Drawing documents that read like a target text collection.

Runs of words are hashed into buckets. How much more common a bucket is in the target than in the
documents gives its gain, and a document's weight is the sum of the gains of its runs (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023). Random noise of the Gumbel
distribution turns the highest scores into a draw without replacement in proportion to the weights.

The cut between drawn and other documents is found without sorting them all. Every partition
reports the median of its keys; their median, weighted by the number of keys, has at least a quarter
of all keys on either side. One pass counts the keys before and after it and finds the medians of
both sides, so each pass discards that quarter or more. Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratewatch.llm import words as w
from ratewatch.llm.columns import column
from ratewatch.operators.ordinal import with_ordinal

_LONG_WORD = 64  # bytes; longer words are hashed one by one
_FEW = 10_000  # keys among which the cut is looked up directly

_SUMS = StructType([StructField(n, LongType()) for n in ("n_words", "n_features", "weight")])


def _crc_table() -> np.ndarray:
    """The CRC-32 state after each single byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table.astype(np.uint32)


_CRC = _crc_table()


def _add_bytes(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 states after the bytes of one span each: all first bytes at once, then all second ones."""
    state = state.copy()
    long = ends - starts > _LONG_WORD
    for i in np.flatnonzero(long):
        state[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes(), int(~state[i])) ^ 0xFFFFFFFF
    rows = np.flatnonzero(~long & (ends > starts))
    at, stop = starts[rows], ends[rows]
    while len(rows):
        now = state[rows]
        state[rows] = _CRC[(now ^ data[at]) & 0xFF] ^ (now >> np.uint32(8))
        more = at + 1 < stop
        rows, at, stop = rows[more], at[more] + 1, stop[more]
    return state


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on: the bucket and the text of each run."""
    data, offsets = w.text_bytes(texts, lower=True)
    spans = w.find_spans(data, offsets, w.LETTERED)
    owners = spans.owners()
    state = np.full(len(owners), 0xFFFFFFFF, np.uint32)
    for size in range(1, longest + 1):
        count = len(owners) - size + 1
        if count <= 0:
            return
        state = state[:count]
        if size > 1:
            state = _CRC[(state ^ np.uint32(ord(" "))) & 0xFF] ^ (state >> np.uint32(8))
        state = _add_bytes(state, data, spans.starts[size - 1:], spans.ends[size - 1:])
        inside = owners[:count] == owners[size - 1:]
        yield (~state[inside]) % np.uint32(buckets), owners[:count][inside]


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """How many runs of all texts fall into each bucket that has any: ``bucket`` and ``runs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for i, j in w.slices(batch.column(0)):
                for found, _ in _features(batch.column(0).slice(i, j - i), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "runs"])

    counted = docs.select(column(text)).mapInArrow(count, "bucket long, runs long")
    return counted.groupBy("bucket").agg(F.sum("runs").alias("runs"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str, target_text: str, longest: int,
                 buckets: int) -> np.ndarray:
    """1000 times the log of how much more common each bucket is in ``target``, rounded down. One
    run is added to every bucket on both sides."""
    found = bucket_counts(docs, text, longest, buckets).withColumnRenamed("runs", "s").join(
        bucket_counts(target, target_text, longest, buckets).withColumnRenamed("runs", "t"), "bucket", "full")
    counts = np.zeros((2, buckets))
    for row in found.collect():  # one row a bucket at most
        counts[:, row.bucket] = row.s or 0, row.t or 0
    (all_s, all_t), (s, t) = counts.sum(axis=1), counts
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int) -> Column:
    """A struct of ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all runs."""
    def sums(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for size, (found, owners) in enumerate(_features(texts, longest, len(gains)), 1):
            bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
            out[0] += np.diff(bounds) if size == 1 else 0
            out[1] += np.diff(bounds)
            out[2] += w.totals(gains[found], bounds)
        return pa.StructArray.from_arrays([pa.array(c) for c in out], _SUMS.names)

    return F.arrow_udf(lambda texts: w.in_slices(texts, sums), _SUMS)(text)


def noise(key: Column, seed: int) -> Column:
    """1000 times a draw from the Gumbel distribution, rounded down, fixed by seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(chance))).cast("long")


class Key(NamedTuple):
    """A document's place in the draw: smaller keys come first."""

    loss: int  # the negated score
    doc: int


class _Side(NamedTuple):
    """Keys on one side of a pivot in one partition, and the middle one of them."""

    count: int
    loss: int | None
    doc: int | None


_SIDES = ", ".join(f"{side}_{n} long" for side in ("before", "after") for n in _Side._fields)


def _split_at(pivot: Key | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the partition: both sides of ``pivot``, which is on neither of them."""
    parts = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches if batch.num_rows]
    loss, doc = np.concatenate(parts, axis=1) if parts else np.empty((2, 0), np.int64)
    before = np.zeros(len(loss), bool)
    after = ~before
    if pivot:
        before = (loss < pivot.loss) | ((loss == pivot.loss) & (doc < pivot.doc))
        after = (loss > pivot.loss) | ((loss == pivot.loss) & (doc > pivot.doc))
    row = []
    for side in (before, after):
        a, b = loss[side], doc[side]
        middle = np.lexsort((b, a))[(len(a) - 1) // 2] if len(a) else None
        row += [len(a), *((int(a[middle]), int(b[middle])) if len(a) else (None, None))]
    names = [c.split()[0] for c in _SIDES.split(", ")]
    yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], names)


def _weighted_median(sides: list[_Side]) -> Key:
    half, seen = sum(s.count for s in sides) / 2, 0
    for side in sorted((s for s in sides if s.count), key=lambda s: s[1:]):
        seen += side.count
        if seen >= half:
            return Key(side.loss, side.doc)
    raise ValueError("no keys")


def last_drawn(keys: DataFrame, draw: int, few: int = _FEW) -> Key | None:
    """The key at position ``draw`` (from 1) of ``keys`` (loss, doc); None when there is none.

    A partition holds its own keys in memory, 16 bytes each. The driver gets one row per partition
    and pass, and at the end up to ``few`` keys."""
    place = F.struct("loss", "doc")
    total = left = keys.count()
    if not 0 < draw <= total:
        return None
    pivot = None
    while left > few:
        found = keys.mapInArrow(partial(_split_at, pivot), _SIDES).collect()
        before, after = [_Side(*r[:3]) for r in found], [_Side(*r[3:]) for r in found]
        n_before, n_after = (sum(s.count for s in side) for side in (before, after))
        if pivot and n_before < draw <= left - n_after:
            return pivot
        if pivot:
            limit = F.struct(*[F.lit(x).cast("long").alias(n) for n, x in pivot._asdict().items()])
            if draw <= n_before:
                keys, left, sides = keys.where(place < limit), n_before, before
            else:
                keys, draw, left, sides = keys.where(place > limit), draw - (left - n_after), n_after, after
            if left * 4 < total:  # later passes then read what is left of the keys only
                keys, total = keys.checkpoint(), left
        else:
            sides = after
        pivot = _weighted_median(sides)
    return Key(*keys.orderBy("loss", "doc").limit(draw).collect()[-1])


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: int = 2024,
             few: int = _FEW) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` words or more are drawn and ranked from 1; the
    others have a null rank. Features are runs of up to ``longest`` words. ``key`` is a number. A
    row without one has no score and is never drawn. Repeated rows get places of their own. A null
    or empty text has no features and weight 0. Without a target all weights follow from the
    documents alone. A table without rows gives none."""
    gains = bucket_gains(docs, target, text, target_text, longest, buckets)
    sums = docs.select(column(key).cast("long").alias("doc"), weigh(column(text), gains, longest).alias("sums"))
    scored = sums.select("doc", "sums.*", (F.col("sums.weight") + noise(F.col("doc"), seed)).alias("score")).checkpoint()
    able = (F.col("n_words") >= least_words) & F.col("doc").isNotNull()
    draw = scored.where(able).count() * percent // 100
    last = last_drawn(scored.where(able).select((-F.col("score")).alias("loss"), "doc"), draw, few)
    drawn = F.lit(False)
    if last:
        at = F.struct((-F.col("score")).alias("loss"), "doc")
        drawn = able & (at <= F.struct(F.lit(last.loss).cast("long").alias("loss"), F.lit(last.doc).cast("long").alias("doc")))
    ranked = with_ordinal(scored.where(drawn), [F.desc("score"), F.col("doc")], "rank")
    # Of repeated rows at the very end, only as many are drawn as there are places.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    others = scored.where(~F.coalesce(drawn, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("doc").alias(key), "n_features", "weight", "score", "rank")
