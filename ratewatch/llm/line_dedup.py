"""Dropping lines that many documents share, with DataFrame functions only.

Boilerplate (a licence, a cookie notice, a menu) repeats line by line across documents. Each line
gets a key: its text without white space at the ends, A-Z in lower case, as hashes. Keys are
range-partitioned and sorted by document, largest first, so one pass over each run of equal keys
sees its first occurrence (which stays) and how many documents follow (which lose the line).

Lines found almost everywhere would make a run that no task can hold. The most frequent keys are
found by a sketch of bounded size and settled by aggregation, which combines rows before they
move. The sketch only picks the way a key is settled, never the outcome.

What leaves the passes is a bitmap per document that loses lines, not its text: bit ``i % 64`` of
word ``i // 64`` says whether line ``i`` stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch.llm.columns import column, columns_but, free_name

_SPACE = " \t\n\x0b\f\r"
_LINE_KEY = ["line_hash", "line_check"]  # 96 bits together
_DOCUMENT = ["key", "version"]


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; the general function is used where it does just that."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(slow)


def _long_lines(docs: DataFrame, key: str, text: str, shortest: int) -> DataFrame:
    """One row per line of ``shortest`` code points or more: its key, document and number."""
    texts = docs.where(column(key).isNotNull()).select(
        column(key).alias("key"), F.xxhash64(column(text)).alias("version"),
        F.posexplode(split_lines(column(text))).alias("line", "content"))
    normal = texts.withColumn("content", _lower_ascii(F.btrim("content", F.lit(_SPACE))))
    return normal.where(F.length("content") >= shortest).select(
        F.xxhash64("content").alias("line_hash"), F.hash("content").alias("line_check"), *_DOCUMENT, "line")


def _dropped_of_busy(lines: DataFrame, busy: DataFrame, least: int) -> DataFrame:
    """Lines to drop among the few ``busy`` keys: one row per key decides, wherever its lines are."""
    lines = lines.join(F.broadcast(busy), "line_hash")
    shared = lines.groupBy(*_LINE_KEY).agg(F.max("key").alias("keeper"), F.count_distinct("key").alias("holders"))
    shared = shared.where(F.col("holders") >= least).drop("holders")
    return lines.join(F.broadcast(shared), _LINE_KEY).where("key < keeper")


def _dropped_of_others(lines: DataFrame, busy: DataFrame, least: int) -> DataFrame:
    """Lines to drop among all other keys, by a pass over sorted runs of equal keys."""
    ranged = lines.join(F.broadcast(busy), "line_hash", "left_anti").repartitionByRange("line_hash")
    run = Window.partitionBy(*_LINE_KEY)
    placed = ranged.withColumn("place", F.dense_rank().over(run.orderBy(F.desc("key"))))
    return placed.withColumn("holders", F.max("place").over(run)).where((F.col("holders") >= least) & (F.col("place") > 1))


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 20, least: int = 3,
                 busiest: int = 1000) -> DataFrame:
    """``key``, ``version`` (a hash of the text) and ``keep`` of each document that loses lines.

    ``keep`` is an array of 64-bit words; lines past its end stay. A line goes if ``least`` or more
    documents hold it, except from the one with the largest key. Shorter lines than ``shortest``
    always stay. Up to ``busiest`` keys are settled by aggregation."""
    lines = _long_lines(docs, key, text, shortest).checkpoint()
    top = lines.agg(F.expr(f"approx_top_k(line_hash, {busiest}, {10 * busiest})").alias("top"))
    busy = top.select(F.explode("top.item").alias("line_hash")).checkpoint()
    dropped = _dropped_of_busy(lines, busy, least).select(*_DOCUMENT, "line").unionByName(
        _dropped_of_others(lines, busy, least).select(*_DOCUMENT, "line"))
    words = dropped.groupBy(*_DOCUMENT, F.shiftright("line", 6).alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line & 63)"))).alias("bits"))
    ordered = words.groupBy(*_DOCUMENT).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))

    def filled(word: Column, i: Column) -> Column:  # words without a dropped line lie between
        before = F.when(i > 0, F.get("words", i - 1).word).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word.word - before - 1), F.array(word.bits))

    return ordered.select(*_DOCUMENT, F.flatten(F.transform("words", filled)).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The ``lines`` that the bitmap ``keep`` leaves; all of them without one."""
    def stays(_: Column, i: Column) -> Column:
        word = F.coalesce(F.get(keep, F.shiftright(i, 6)), F.lit(-1).cast("long"))
        return F.getbit(word, i.bitwiseAND(F.lit(63))) == 1

    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, stays))


def drop_shared_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "keep", **rules) -> DataFrame:
    """``docs`` with the bitmap of each document's lines in the column ``into``, null where all
    stay; :func:`kept_lines` applies it. ``rules`` are those of :func:`keep_bitmaps`.

    Rows with one key are one document, whatever their texts. A row without a key keeps all lines
    and counts for none. A null or empty text has one empty line, which stays. Repeated rows get
    equal results. Other columns stay; one named ``into`` is replaced. A table without rows gives
    none."""
    name, result = free_name(docs, "bitmap_of"), free_name(docs, "bitmap")
    found = keep_bitmaps(docs, key, text, **rules).select(F.struct(*_DOCUMENT).alias(name), F.col("keep").alias(result))
    document = F.struct(column(key).alias("key"), F.xxhash64(column(text)).alias("version"))
    return docs.join(found, document == F.col(name), "left").select(*columns_but(docs, into), F.col(result).alias(into))
