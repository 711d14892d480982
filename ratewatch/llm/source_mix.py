"""Mixing sources to target weights by pivotal rounding, with DataFrame functions only.

Each source gets a target number of words; a document of the source should then be taken
target / source size times, which is rarely a whole number. Rounding each document on its own
would miss the targets by chance. Pivotal rounding settles two documents at a time: words move
from one's expected share to the other's, in a random direction, until one of the two is taken
a whole number of times. The other one goes on to meet the next. Expected copies stay right for
each document and the source's total stays put throughout, so only the very last document of a
source is a coin toss. What that toss adds or takes away is made up for by turning the decision on a
few others of the source, from large to small.

The meetings form a tree: documents are dealt into blocks of bounded size, each block leaves
one document unsettled, and those meet in blocks again. A source with a third of all documents
simply has more blocks. Only keys and sizes are shuffled, and every chance is a hash of keys, so
that a rerun, or a task repeated after a lost executor, decides alike.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.columns import column, columns_but, free_name

BLOCK = 64  # documents that meet in one block, on average
_SPARE = 8


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], percent: int, most: int) -> DataFrame:
    """``sizes`` (source, source_size, ...; one row per source) with each source's ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``percent`` of
    all words. No target passes ``most`` times the source's size; what is over goes to the
    others by weight. A source is full exactly if the level that the sources before it leave,
    in order of size per weight, reaches it; so one ordered pass finds all targets. It runs in
    one task, over one row per source."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(x)) for x in weights])
    limit = F.col("source_size") * F.lit(float(most))
    ranked = sizes.withColumn("weight", F.get(cycle, rank % len(weights))).withColumn("limit", limit)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * F.lit(percent / 100) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / F.sum("weight").over(after))
    full = F.col("level") * F.col("weight") >= F.col("limit")
    shared = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), "source", "level"))).over(every)
    target = F.when(full, F.col("limit")).otherwise(F.col("weight") * shared.level)
    return levels.withColumn("target", target).drop("weight", "limit", "level")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chance(seed: int, *keys: Column) -> Column:
    """A number from 0 up to 1, fixed by the keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(a: Column, b: Column, seed: int) -> Column:
    """Moves words between the expected shares of two documents until one is settled:
    ``settled`` and ``open``. ``up`` is what ``a`` can gain from ``b``, ``down`` what it can
    lose; each direction's chance keeps both expectations as they were."""
    def moved(d: Column, share: Column) -> Column:
        return F.struct(d.key.alias("key"), d.size.alias("size"), share.alias("share"))

    def decide(m: Column) -> Column:
        gain = m.up + m.down <= 0
        gain = gain | (_chance(seed, a.key, b.key) * (m.up + m.down) < m.down)
        a_full, b_empty = moved(a, F.lit(1.0)), moved(b, F.lit(0.0))
        a_empty, b_full = moved(a, F.lit(0.0)), moved(b, F.lit(1.0))
        a_rest = moved(a, F.when(gain, a.share + m.up / a.size).otherwise(a.share - m.down / a.size))
        b_rest = moved(b, F.when(gain, b.share - m.up / b.size).otherwise(b.share + m.down / b.size))
        a_settles = F.when(gain, m.room_a <= m.has_b).otherwise(m.has_a <= m.room_b)
        return F.struct(
            F.when(a_settles, F.when(gain, a_full).otherwise(a_empty))
            .otherwise(F.when(gain, b_empty).otherwise(b_full)).alias("settled"),
            F.when(a_settles, b_rest).otherwise(a_rest).alias("open"),
        )

    room_a, room_b = (1 - a.share) * a.size, (1 - b.share) * b.size
    has_a, has_b = a.share * a.size, b.share * b.size
    return _let(F.struct(room_a.alias("room_a"), room_b.alias("room_b"), has_a.alias("has_a"), has_b.alias("has_b"),
                         F.least(room_a, has_b).alias("up"), F.least(has_a, room_b).alias("down")), decide)


def _settle_block(docs: Column, seed: int) -> Column:
    """All documents of a block but one, settled, and the ``open`` one."""
    first = F.get(docs, F.lit(0))
    start = F.struct(F.slice(docs, 1, 0).alias("settled"), first.alias("open"))

    def add(at: Column, doc: Column) -> Column:
        return _let(_meet(at.open, doc, seed), lambda m: F.struct(
            F.concat(at.settled, F.array(m.settled)).alias("settled"), m.open.alias("open")))

    return F.aggregate(F.slice(docs, F.lit(2), F.greatest(F.size(docs) - 1, F.lit(0))), start, add)


def pivotal_round(docs: DataFrame, largest: int, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """``source``, ``key`` and ``share`` of ``docs`` (source, key, size above 0, share between 0 and 1)
    with each share rounded to 0 or 1, so that the sum of share * size hardly changes in any source.

    ``largest``: documents of the largest source; it sets the number of levels of the tree."""
    settled: list[DataFrame] = []
    blocks, level = largest, 0
    while True:
        blocks, level = -(-blocks // block), level + 1
        dealt = F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.lit(blocks))
        doc = F.struct("key", "size", "share")
        met = docs.groupBy("source", dealt.alias("block")).agg(F.array_sort(F.collect_list(doc)).alias("docs")).select(
            "source", _settle_block(F.col("docs"), seed + level).alias("met")).checkpoint()
        settled.append(met.select("source", F.explode("met.settled").alias("doc")).select("source", "doc.*"))
        docs = met.select("source", "met.open.*")
        if blocks == 1:
            break
    last = docs.withColumn("taken", (_chance(seed, F.col("key")) < F.col("share")).cast("double"))
    done = reduce(DataFrame.unionByName, settled)
    missing = last.select("source", (F.col("size") * (F.col("share") - F.col("taken"))).alias("missing"))
    turned = _make_up(missing, done, seed)
    tossed = last.select("source", "key", F.col("taken").alias("share"))
    return done.select("source", "key", "share").unionByName(tossed).unionByName(turned).groupBy("source", "key").agg(
        F.sum("share").alias("share"))


def _make_up(missing: DataFrame, settled: DataFrame, seed: int) -> DataFrame:
    """Decisions to turn so that the words ``missing`` from each source (source, missing) come to
    about none: source, key and ``share``, 1 for a document to take after all and -1 for one to leave.

    The choice is among ``2 * _SPARE`` documents of each power of two in size and each decision, so it
    is bounded however large the source. From large to small, each is turned if that brings the total
    nearer."""
    doc, order = F.struct("size", "key", "share"), F.xxhash64(F.lit(seed), "key")
    scale, slot = F.floor(F.log2("size")), F.pmod(order, F.lit(_SPARE))
    some = settled.groupBy("source", "share", scale.alias("scale"), slot.alias("slot")).agg(
        F.array_distinct(F.array(F.min_by(doc, order), F.max_by(doc, order))).alias("docs"))
    choice = some.groupBy("source").agg(F.reverse(F.array_sort(F.flatten(F.collect_list("docs")))).alias("docs"))
    paired = missing.join(choice.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    start = F.struct(F.col("missing").alias("left"), F.slice("docs", 1, 0).alias("turned"))

    def consider(at: Column, doc: Column) -> Column:
        left = at.left - F.when(doc.share == 0, doc.size).otherwise(-doc.size)
        return F.when(F.abs(left) < F.abs(at.left), F.struct(
            left.alias("left"), F.concat(at.turned, F.array(doc)).alias("turned"))).otherwise(at)

    turned = paired.select("source", F.explode(F.aggregate("docs", start, consider).turned).alias("doc"))
    return turned.select("source", "doc.key", (1 - 2 * F.col("doc.share")).alias("share"))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", into: str = "mix",
                weights: Sequence[float] = (5, 2, 1), percent: int = 150, most: int = 2, seed: int = 20240205) -> DataFrame:
    """``docs`` with a struct column ``into``: ``source_size``, ``target`` (of the source, in
    words) and ``copies`` (how often the mix takes the document, at most ``most`` times).

    ``size`` is a column of word counts; null counts as 0. A null source is a source of its own.
    Rows with equal source and key are taken equally often. Other columns stay; one named
    ``into`` is replaced. Documents without words are taken 0 times. A table without rows gives
    none."""
    rows = docs.select(
        F.struct(column(source).alias("source")).alias("s"), F.struct(column(key).alias("key")).alias("k"),
        F.coalesce(column(size).cast("long"), F.lit(0)).alias("size"))
    units = rows.groupBy(F.col("s.source").alias("source"), F.col("k.key").alias("key")).agg(
        F.sum("size").alias("size")).checkpoint()
    sources = source_targets(
        units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")),
        weights, percent, most).checkpoint()
    largest = sources.agg(F.max("docs")).first()[0] or 1
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(ratio + F.lit(1e-9))
    # Keys sit in structs, where two nulls are equal.
    grouped = sources.select(F.struct("source").alias("group"), "source_size", "target")
    shares = units.withColumn("group", F.struct("source")).join(grouped, "group").select(
        "source", "key", "size", "source_size", "target",
        F.when(F.col("size") > 0, whole).otherwise(0).cast("long").alias("whole"),
        F.when(F.col("size") > 0, F.greatest(ratio - whole, F.lit(0.0))).otherwise(0.0).alias("share"))
    rounded = pivotal_round(shares.where("share > 0").select("source", "key", "size", "share"), largest, seed)
    names = {n: free_name(docs, n) for n in ("unit", "decision")}
    extra = rounded.select(F.struct("source", "key").alias("unit"), F.col("share").cast("long").alias("extra"))
    plan = shares.withColumn("unit", F.struct("source", "key")).join(extra, "unit", "left").select(
        F.col("unit").alias(names["unit"]),
        F.struct("source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies")).alias(
            names["decision"]))
    unit = F.struct(column(source).alias("source"), column(key).alias("key"))
    return docs.join(plan, unit == F.col(names["unit"]), "left").select(
        *columns_but(docs, into), F.col(names["decision"]).alias(into))
