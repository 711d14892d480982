import random

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F

from ratewatch.llm import near_duplicates as nd


def _components(sets, percent=75):
    """By comparing every document with every other."""
    home = {i: i for i in sets}

    def top(i):
        while home[i] != i:
            i = home[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * percent:
                low, high = sorted((top(a), top(b)))
                home[high] = low
    return {i: top(i) for i in sets}


def test_families_of_edited_texts_match_a_full_comparison(spark):
    rng = random.Random(7)
    rows = []
    for family in range(12):
        words = [f"w{family}x{k}" for k in range(120)]
        for copy in range(25):
            edited = list(words)
            for at in rng.sample(range(len(words)), rng.randint(0, 6)):
                edited[at] = f"n{family}y{copy}z{at}"
            rows.append((len(rows), " ".join(edited)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component for r in nd.near_duplicates(docs).select("doc_id", "copies.component").collect()}
    expected = _components(sets)
    assert len(set(expected.values())) > 12 and got == expected


def test_tiles_may_span_batches():
    rng = np.random.default_rng(3)
    shared = rng.integers(0, 1 << 62, 100)
    sets, tile = [], []
    for number in range(3):
        for _ in range(5):
            sets.append(np.sort(np.concatenate([shared[:90] + number, rng.integers(0, 1 << 62, 10)])).tolist())
            tile.append(number)
    n = len(sets)
    rows = pa.RecordBatch.from_pydict({
        "id": list(range(n)), "n_shingles": [100] * n, "component": list(range(n)), "part": [0] * n,
        "home": [True] * n, "first": [False] * n, "crossing": [False] * n, "tile": tile,
        "bits": nd._shingle_bits(pa.array(sets, pa.list_(pa.int64()))),
    })
    expected = {(a, b) for a in range(n) for b in range(a + 1, n) if tile[a] == tile[b]}
    for size in (1, 4, 7, n):
        batches = iter([rows.slice(i, size) for i in range(0, n, size)] + [rows.slice(0, 0)])
        pairs = [tuple(p.values()) for found in nd._compare_tiles(75)(batches) for p in found.to_pylist()]
        assert sorted(pairs) == sorted(expected)


def test_a_filter_on_hits_scans_texts_once(spark):
    from ratewatch.llm.decontamination import find_benchmark_text

    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    clean = find_benchmark_text(docs, items).where(~F.col("benchmark_hits.contaminated"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and clean.count() == 0
