"""Quality rules judged per document and per host.

Each text is measured once (words, symbols, repeated lines and word windows); each rule is a
plain expression over those figures. Rule failures are summed by host and each host's failure
rate is shrunk towards the rate of all hosts by a beta prior fitted to the hosts themselves, so
a host with three documents isn't judged by three documents. The verdict on the host then
decides what a failed rule means for a document:

* trusted host (rate below ``trusted``, or below half that of the median host): only the base rules
  count; odd symbols are its style.
* other host: any failed rule rejects the document.
* closed host (rate of ``closed`` or more): every document is rejected.

Hosts that differ no more than by chance all get about the same rate, so none of them is trusted for
a lucky draw. ``closed`` doesn't follow the other hosts, as it also rejects documents without a fault.

Repeated lines count by their share of the words: a short line that stands at the top and bottom of
a text doesn't spoil it.

The texts are read twice (once for the hosts, once for the documents) and never shuffled; only
one row of counts per host and task is.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratewatch.llm import words as w
from ratewatch.llm.columns import column, columns_but, free_name

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_WINDOW = 8  # words in a window that counts as repeated text
COUNTS = ["n_words", "word_chars", "n_symbols", "n_exclaims", "n_lines", "n_dup_lines", "n_dup_words", "n_repeat_words"]

BASE_RULES = {
    "short": "n_words < 20",
    "repeats": "100 * n_repeat_words > 30 * n_words",
}
STYLE_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "exclaims": "10 * n_exclaims > 3 * n_words",
    "dup_lines": "10 * n_dup_words > 3 * n_words",
}


def measure(texts: pa.Array) -> pa.Array:
    data, offsets = w.text_bytes(texts)
    spans = w.find_spans(data, offsets, w.SPACED)
    owners = spans.owners()
    chars = w.totals(w.SPACED[data] & ((data & 0xC0) != 0x80), offsets)

    lines = w.find_spans(data, offsets, w.NOT_NEWLINE)
    line_words = np.searchsorted(spans.starts, lines.ends) - np.searchsorted(spans.starts, lines.starts)
    filled = line_words > 0
    line_owner = lines.owners()[filled]
    line_keys = w.within(w.hash_spans(data, lines.starts[filled], lines.ends[filled]), line_owner)
    _, copied = w.repeated(line_keys)

    starts, windows = w.window_hashes(w.hash_spans(data, spans.starts, spans.ends), spans.first, _WINDOW)
    again, _ = w.repeated(w.within(windows, owners[starts]))
    steps = np.zeros(len(owners) + 1, np.int64)
    steps[starts[again]] += 1
    steps[starts[again] + _WINDOW] -= 1

    counts = [
        np.diff(spans.first),
        chars,
        w.totals(_SYMBOLS[data], offsets),
        w.totals(data == ord("!"), offsets),
        np.bincount(line_owner, minlength=len(texts)),
        np.bincount(line_owner[copied], minlength=len(texts)),
        np.bincount(line_owner[copied], line_words[filled][copied], len(texts)).astype(np.int64),
        w.totals(np.cumsum(steps[:-1]) > 0, spans.first),
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], COUNTS)


def _measure_all(texts: pa.Array) -> pa.Array:
    return w.in_slices(texts, measure)


def measure_text(text: Column) -> Column:
    """A struct of counts of each whole text. A null text has no words, so all are 0.

    Marked as non-deterministic, so that a filter on the counts doesn't measure each text again."""
    return F.arrow_udf(_measure_all, StructType([StructField(c, LongType()) for c in COUNTS])).asNondeterministic()(text)


def _fails(rules: dict[str, str], counts: str) -> list[Column]:
    """For each rule, whether the counts in the struct column ``counts`` break it."""
    return [F.expr(re.sub(r"\bn_\w+", lambda m: f"`{counts}`.{m[0]}", rule)) for rule in rules.values()]


def host_rates(docs: DataFrame, text: str, host: str) -> DataFrame:
    """One row per host: ``host``, ``docs``, ``failures`` (documents that break any rule) and
    the shrunk failure ``rate``.

    The beta prior has the mean of all documents and the strength that explains how far the
    hosts' own rates spread beyond chance (method of moments); hosts that don't differ beyond
    chance all get about the common rate."""
    counted = docs.select(column(host).alias("host"), measure_text(column(text)).alias("counts"))
    broken = reduce(or_, _fails(BASE_RULES | STYLE_RULES, "counts"))
    hosts = counted.groupBy("host").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(broken.cast("long")).alias("failures")
    ).checkpoint()
    of_all = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("docs").alias("docs"), F.sum("failures").alias("failures"),
        F.sum(F.col("docs").cast("double") ** 2).alias("squares"),
        F.sum(F.col("failures").cast("double") ** 2 / F.col("docs")).alias("weighted"),
    ).first()
    mean, strength = _beta_prior(of_all) if of_all.docs else (0.0, 1.0)
    rate = (F.col("failures") + F.lit(mean * strength)) / (F.col("docs") + F.lit(strength))
    return hosts.withColumn("rate", rate)


def _beta_prior(of_all) -> tuple[float, float]:
    """Mean and strength (in documents) of the hosts' failure rates."""
    mean = of_all.failures / of_all.docs
    chance = mean * (1 - mean)
    spread = of_all.docs - of_all.squares / of_all.docs
    if of_all.hosts < 2 or not chance or spread <= 0:
        return mean, 1.0
    between = (of_all.weighted - of_all.docs * mean**2 - (of_all.hosts - 1) * chance) / spread
    return mean, min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", into: str = "verdict",
                    trusted: float = 0.005, closed: float = 0.8, broadcast_hosts: int = 200_000) -> DataFrame:
    """``docs`` with a struct column ``into``: the counts of the text, ``base_failed``,
    ``failed_rules``, ``host_rate`` and ``kept``.

    All other columns stay as they are (one named ``into`` is replaced) and repeated rows each
    get the same verdict. A null text fails as short. Documents with a null host share one host.
    A table without rows gives none. Up to ``broadcast_hosts`` hosts are sent to every task;
    more are joined by a shuffle."""
    rates = host_rates(docs, text, host)
    key, rate, counts = (free_name(docs, n) for n in ("host_key", "host_rate", "counts"))
    of_all = rates.agg(F.count(F.lit(1)).alias("hosts"), F.percentile_approx("rate", 0.5).alias("median")).first()
    trusted = max(trusted, (of_all.median or 0.0) / 2)
    rates = rates.select(F.struct("host").alias(key), F.col("rate").alias(rate))
    if of_all.hosts <= broadcast_hosts:
        rates = F.broadcast(rates)
    joined = docs.withColumn(counts, measure_text(column(text))).join(
        rates, F.struct(column(host).alias("host")) == F.col(key), "left")
    base = _fails(BASE_RULES, counts)
    style = _fails(STYLE_RULES, counts)
    names = [*BASE_RULES, *STYLE_RULES]
    base_failed, styled = reduce(or_, base), reduce(or_, style)
    verdict = F.struct(
        f"`{counts}`.*",
        base_failed.alias("base_failed"),
        F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in zip(names, base + style)])).alias("failed_rules"),
        F.col(rate).alias("host_rate"),
        (~base_failed & (F.col(rate) < closed) & (~styled | (F.col(rate) < trusted))).alias("kept"),
    )
    return joined.select(*columns_but(docs, into), verdict.alias(into))
