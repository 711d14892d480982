"""Drawing documents by importance against a plain-Python version. All texts are made up."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from ratewatch.llm import importance

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text, longest):
    words = _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


def _expected(rows, target, longest, percent):
    s = collections.Counter(b for _, t in rows for b in _runs(t, longest)[1])
    t = collections.Counter(b for x in target for b in _runs(x, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    scored = []
    for doc, text in rows:
        words, runs = _runs(text, longest)
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"9:{doc}".encode()).hexdigest()[:8], 16)
        score = None if doc is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((doc, len(runs), weight, score, words >= 5 and doc is not None))
    able = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = [i + 1 if i < len(able) * percent // 100 else None for i in range(len(able))]
    return sorted([repr((*r[:4], n)) for r, n in zip(able, ranks)] + [repr((*r[:4], None)) for r in scored if not r[4]])


@pytest.mark.parametrize("longest, percent, few", [(1, 10, 1), (2, 50, 7), (1, 100, 10_000), (1, 0, 1)])
def test_draw_equals_a_full_sort(spark, longest, percent, few):
    rng = random.Random(3)
    words = ["ka", "Lo", "né", "日本", "tu", "a" * 90, "b2", "MIX"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(12)))) for i in range(150)]
    rows += [(None, "ka ka ka ka ka"), (200, None), (201, ""), (202, "x" * 70_000), *rows[:3] * 2]
    target = ["ka lo ka né", None, "tu b2."]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(5)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
                                buckets=50, least_words=5, percent=percent, seed=9, few=few)
    assert sorted(repr(tuple(r)) for r in found.collect()) == _expected(rows, target, longest, percent)


@pytest.mark.parametrize("few", [1, 3])
def test_cut_among_equal_keys(spark, few):
    values = sorted([(5, 1)] * 40 + [(1, i) for i in range(10)] + [(7, 2)] * 3 + [(5, 0)])
    keys = spark.createDataFrame(values, "loss long, doc long").repartition(4)
    for draw in (1, 10, 11, 12, 30, 51, 52, 54):
        assert importance.last_drawn(keys, draw, few) == values[draw - 1]
    assert importance.last_drawn(keys, 0) is None and importance.last_drawn(keys, 55) is None


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two " * 20)], none.schema)
    assert importance.resample(none, some).count() == 0
    assert importance.resample(some, none, percent=100).first().rank == 1
