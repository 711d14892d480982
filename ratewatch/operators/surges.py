"""Telling real surges from chance.

A ratio alone makes a small community TRENDING after a single comment. Here each live count gets
the probability that a community with that baseline reaches it by chance, and the limit for calling
a count significant follows from how many communities are tested at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewatch import defaults
from ratewatch.operators.baseline import min_support_filter

_LEAST = 1e-300  # smaller probabilities are given as 0


def _series(ratio_of_step, size: int) -> np.ndarray:
    """1 + r1 + r1 * r2 + ... for each row, until further terms no longer count."""
    total, term, step = np.ones(size), np.ones(size), 1
    while (term > total * 1e-17).any():
        term = term * ratio_of_step(step)
        total += term
        step += 1
    return total


def poisson_tail(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The probability that Poisson variables with these means reach these counts.

    Sums the tail on the side of the mean that the count is on, so that small probabilities keep
    their digits."""
    out = np.where(counts <= 0, 1.0, 0.0)
    for above in (True, False):
        rows = np.flatnonzero((counts > 0) & (means > 0) & ((counts > means) == above))
        mean = means[rows]
        start = counts[rows].astype(float) - (not above)  # the largest term of the sum
        first = start * np.log(mean) - mean - np.array([math.lgamma(k + 1) for k in start])
        if above:
            total = _series(lambda step: mean / (start + step), len(rows))
            out[rows] = np.exp(first + np.log(total))
        else:
            total = _series(lambda step: np.maximum(start - step + 1, 0) / mean, len(rows))
            out[rows] = 1 - np.exp(first + np.log(total))
    return np.where(out < _LEAST, 0.0, np.minimum(out, 1.0))


def chance_of(count: Column, expected: Column) -> Column:
    """The probability of at least ``count`` comments where ``expected`` are usual."""
    @F.pandas_udf("double")
    def tail(counts: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(poisson_tail(counts.to_numpy(), means.to_numpy()))

    return tail(count, expected)


def significant_surges(baseline: DataFrame, counters: DataFrame, min_total: int = defaults.MIN_TOTAL,
                       window_s: int = defaults.WINDOW_S, fdr: float = 0.05) -> DataFrame:
    """Each live count of a well-supported community with its chance, and whether it is significant.

    In each window, at most a share ``fdr`` of the significant counts is expected to be chance
    (Benjamini and Hochberg's procedure over all well-supported communities, silent ones included).
    Communities without a baseline rate are left out. A window has one narrow row per community."""
    tested = min_support_filter(baseline, min_total).where("avg_comments_per_hour is not null")
    communities = tested.count()
    expected = F.col("avg_comments_per_hour") * F.lit(window_s / 3600)
    scored = counters.join(tested.select("subreddit", expected.alias("expected")), "subreddit").select(
        "subreddit", "window_start", "comment_count", "expected",
        chance_of(F.col("comment_count"), F.col("expected")).alias("p_value"))
    window = Window.partitionBy("window_start")
    as_small = F.count(F.lit(1)).over(window.orderBy("p_value"))  # equal ones included
    passes = F.col("p_value") * F.lit(communities) <= as_small * F.lit(fdr)
    limit = F.max(F.when(F.col("passes"), F.col("p_value"))).over(window)
    return scored.withColumn("passes", passes).withColumn(
        "significant", F.coalesce(F.col("p_value") <= limit, F.lit(False))).drop("passes")
