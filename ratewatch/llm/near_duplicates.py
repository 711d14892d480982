"""Near-duplicate documents: a Jaccard join on sets of word shingles, exact for every pair with a
common MinHash key.

1. Documents with equal sets become one: only the first goes on.
2. Each set gets 40 keys of four minimum hashes. Two sets that share 75 % or more of their
   shingles have a key in common but for a chance of 3 in 10 million; sets that merely share a
   passage rarely do, however many documents hold that passage.
3. Documents with a common key are compared with the first of them, if their sizes allow it, and
   links are put together to components. That settles large groups of copies in linear time.
4. Where documents with a common key are still in different components, the rest is compared
   in tiles: bounded blocks of documents from one size band and the next. Each set has a hashed
   bitmap; shingles whose bits the other bitmap lacks can't be shared, so counting bits bounds
   the overlap from above. Pairs that pass are intersected exactly.

No pair that shares a key is left out, whatever the size of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ratewatch.llm import words as w
from ratewatch.llm.columns import column, columns_but, free_name
from ratewatch.llm.components import connect

SHINGLE = 5
_BANDS, _ROWS = 40, 4
_SALTS = np.random.default_rng(75).integers(0, 1 << 63, (_BANDS * _ROWS, 2), np.uint64) * np.uint64(2) + np.uint64(1)
_TILE = 4096  # documents on each side of a tile
_LEAST_BITS, _MOST_BITS = 64, 1 << 18

_FEATURES = StructType([
    StructField("n_shingles", LongType()), StructField("content", ArrayType(LongType())),
    StructField("keys", ArrayType(LongType())),
])


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, and where those of each text begin (and the end)."""
    data, offsets = w.text_bytes(texts, lower=True)
    spans = w.find_spans(data, offsets, w.SPACED)
    hashes = w.hash_spans(data, spans.starts, spans.ends)
    starts, values = w.window_hashes(hashes, spans.first, SHINGLE)
    counts = np.diff(spans.first)
    for size in range(1, SHINGLE):  # a text of fewer words is one shingle
        short = spans.first[:-1][counts == size]
        whole = np.full(len(short), size, np.uint64)
        for k in range(size):
            whole = w.mixed(whole * np.uint64(0x9E3779B97F4A7C15) + hashes[short + k])
        starts, values = np.concatenate([starts, short]), np.concatenate([values, whole])
    order = np.argsort(starts, kind="stable")
    owners, values = spans.owners()[starts[order]], values[order]
    _, copy = w.repeated(w.within(values, owners))
    owners, values = owners[~copy], values[~copy]
    return values, np.searchsorted(owners, np.arange(len(texts) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _features(texts: pa.Array) -> pa.Array:
    values, bounds = _shingles(texts)
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    at = bounds[:-1][filled]
    keys = np.zeros((len(filled), _BANDS), np.uint64)
    sums = np.zeros((len(texts), 2), np.uint64)
    if len(filled):
        for i, (flip, factor) in enumerate(_SALTS):
            low = np.minimum.reduceat((values ^ flip) * factor, at)
            keys[:, i // _ROWS] = w.mixed(keys[:, i // _ROWS] * np.uint64(0x9E3779B97F4A7C15) + low + np.uint64(i))
        sums[filled, 0] = np.add.reduceat(values, at)
        sums[filled, 1] = np.add.reduceat(w.mixed(values ^ np.uint64(0x5851F42D4C957F2D)), at)
    counts = np.zeros(len(texts) + 1, np.int64)
    counts[1:][filled] = _BANDS
    return pa.StructArray.from_arrays([
        pa.array(sizes, pa.int64()), _lists(sums.ravel(), np.arange(len(texts) + 1) * 2),
        _lists(keys.ravel(), np.cumsum(counts)),
    ], _FEATURES.names)


def _all_features(texts: pa.Array) -> pa.Array:
    return w.in_slices(texts, _features)


def _all_sets(texts: pa.Array) -> pa.Array:
    def sets(part: pa.Array) -> pa.Array:
        values, bounds = _shingles(part)
        owners = np.repeat(np.arange(len(part)), np.diff(bounds))
        return _lists(values[np.lexsort((values, owners))], bounds)
    return w.in_slices(texts, sets)


def shingle_set(text: Column) -> Column:
    """The sorted hashes of a text's distinct shingles; empty for a text without words."""
    return F.arrow_udf(_all_sets, ArrayType(LongType()))(text)


def _shingle_bits(sets: pa.Array) -> pa.Array:
    """For each set, a bitmap of 8 to 16 bits a shingle, each with the bit at its remainder."""
    bits = []
    for values in sets:
        hashes = values.values.to_numpy().view(np.uint64)
        length = min(max(1 << (8 * len(hashes)).bit_length(), _LEAST_BITS), _MOST_BITS)
        flags = np.zeros(length, bool)
        flags[hashes & np.uint64(length - 1)] = True
        bits.append(np.packbits(flags, bitorder="little").tobytes())
    return pa.array(bits, pa.binary())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share ``percent`` of their union or more."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    size_a, size_b = F.size("set_a"), F.size("set_b")
    near = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent  # else too few can be shared
    shared = F.size(F.array_intersect("set_a", "set_b"))
    alike = shared * 100 >= (size_a + size_b - shared) * percent
    return pairs.join(a, "a").join(b, "b").where(near & alike).select("a", "b")


def _bitmaps(bits: list[bytes]) -> np.ndarray:
    """All bitmaps folded to the length of the shortest, one row of 64-bit words each."""
    length = min(map(len, bits))
    out = np.empty((len(bits), length), np.uint8)
    for i, b in enumerate(bits):
        # A hash has its bit at its remainder, so folding keeps equal hashes on equal bits.
        out[i] = np.bitwise_or.reduce(np.frombuffer(b, np.uint8).reshape(-1, length), axis=0)
    return out.view(np.uint64)


def _compare_tiles(percent: int):
    """A function over batches sorted by tile, which holds one tile at a time."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows so far of the tile that comes last
        for batch in batches:
            found = []
            tiles = batch["tile"].to_numpy()
            edges = np.flatnonzero(np.diff(tiles, prepend=tiles[:1] - 1)).tolist()
            for i, j in zip(edges, [*edges[1:], len(tiles)]):
                if held and held[-1]["tile"][0].as_py() != tiles[i]:
                    found.append(_compare(pa.Table.from_batches(held), percent))
                    held = []
                held.append(batch.slice(i, j - i))
            if found:
                yield _pairs(np.concatenate(found))
        if held:
            yield _pairs(_compare(pa.Table.from_batches(held), percent))
    return compare


def _pairs(found: np.ndarray) -> pa.RecordBatch:
    found = np.unique(found, axis=0)
    return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _compare(tile: pa.Table, percent: int) -> np.ndarray:
    """Pairs of a tile, in different components, whose overlap may reach the limit."""
    ids, sizes, component, part = (tile[c].to_numpy() for c in ("id", "n_shingles", "component", "part"))
    home, first = (tile[c].to_numpy(zero_copy_only=False) for c in ("home", "first"))
    if component.min() == component.max():
        return np.empty((0, 2), np.int64)
    maps = _bitmaps(tile["bits"].to_pylist())
    ones = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    names, counts = np.unique(component, return_counts=True)
    rest = np.flatnonzero(component != names[counts.argmax()])  # each pair has one of these
    crossing = tile["crossing"][0].as_py()
    out = []
    for i in rest.tolist():
        other = (component != component[i]) & (home | home[i]) & ~(first | first[i])
        if crossing:
            other &= part != part[i]
        j = np.flatnonzero(other)
        shared = np.bitwise_count(maps[j] & maps[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - ones[i] + shared, sizes[j] - ones[j] + shared)
        j = j[most * 100 >= (sizes[i] + sizes[j] - most) * percent]
        out.append(np.stack([np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j])], axis=1))
    return np.concatenate(out)


def _unsettled(grouped: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``grouped`` (key, id, first), with their component and the number of documents
    with the key, where a key has documents in different components."""
    placed = grouped.join(found.select(F.col("node").alias("id"), "component"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("documents"),
    ).where("low < high and documents > 2").select("key", "documents")
    return placed.join(mixed, "key")


def _connect_more(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links."""
    links = links.checkpoint()
    if links.isEmpty():
        return found
    return connect(found.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(links))


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Pairs left to compare: ``members`` has key, id, n_shingles, bits, component, first (of
    its key, compared with all others already) and the number of documents with the key."""
    band = F.floor(F.log(F.col("n_shingles")) / math.log(100 / percent) + 1e-9)
    parts = F.ceil(F.col("documents") / _TILE)
    part = F.pmod(F.xxhash64("id", "key"), parts)
    return (
        members.withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("crossing", F.col("part") != F.col("other"))
        .withColumn("tile", F.xxhash64("key", F.when(F.col("home"), band).otherwise(band - 1),
                                       F.least("part", "other"), F.greatest("part", "other")))
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "copies",
                    percent: int = 75) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_shingles`` (distinct shingles of five words,
    A-Z in lower case) and ``component`` (the smallest key reachable by links, its own included).

    Two documents link when their shingle sets share ``percent`` of their union or more. A text
    of one to four words is one shingle. A null text or one without words has none and links
    with nothing. ``key`` is a number that tells texts apart; a row without one links with
    nothing and has no component. Repeated rows get equal results. Other columns stay; one named
    ``into`` is replaced. A table without rows gives none."""
    texts = docs.select(column(key).cast("long").alias("id"), column(text).alias("text"))
    features = texts.select("id", F.arrow_udf(_all_features, _FEATURES)("text").alias("f")).select("id", "f.*").checkpoint()
    originals = features.where("n_shingles > 0 and id is not null").groupBy("content").agg(F.min("id").alias("original"))
    firsts = features.join(originals.select(F.col("original").alias("id")), "id", "left_semi")

    keyed = firsts.select(F.explode("keys").alias("key"), "id")
    groups = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    grouped = keyed.join(groups.select("key", "first"), "key").checkpoint()
    with_first = grouped.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    compared = texts.join(grouped.select("id").distinct(), "id", "left_semi")
    sets = compared.select("id", shingle_set(F.col("text")).alias("shingles")).checkpoint()
    found = connect(_linked(with_first, sets, percent).checkpoint())
    unsettled = _unsettled(grouped, found)
    bitmaps = sets.join(unsettled.select("id").distinct(), "id", "left_semi").select(
        "id", F.size("shingles").cast("long").alias("n_shingles"),
        F.arrow_udf(_shingle_bits, BinaryType())("shingles").alias("bits"))
    members = unsettled.join(bitmaps, "id").withColumn("first", F.col("id") == F.col("first"))
    tiles = _tiles(members, percent).repartition("tile").sortWithinPartitions("tile")
    pairs = tiles.mapInArrow(_compare_tiles(percent), "a long, b long").distinct()
    found = _connect_more(found, _linked(pairs, sets, percent))

    place = originals.join(found.select(F.col("node").alias("original"), "component"), "original", "left").select(
        "content", F.coalesce("component", "original").alias("component"))
    of_id = features.join(place, "content", "left").groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("component").alias("component"))
    name, result = free_name(docs, "id"), free_name(docs, "result")
    result_rows = of_id.select(F.struct("id").alias(name), F.struct(
        "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")).alias(result))
    return docs.join(result_rows, F.struct(column(key).cast("long").alias("id")) == F.col(name), "left").select(
        *columns_but(docs, into), F.col(result).alias(into))
