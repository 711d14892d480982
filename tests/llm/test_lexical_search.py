"""Ranked search against a plain-Python version. All texts are made up."""

import collections
import math
import random
import re

import pytest

from ratewatch.llm import lexical_search

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _terms(text):
    return _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, queries, top):
    bags = [(d, collections.Counter(_terms(t))) for d, t in docs]
    n, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    out = []
    for item, terms in queries.items():
        scores = []
        for doc, bag in bags:
            score = 0
            for term in terms:
                if bag[term]:
                    df = sum(term in b for _, b in bags)
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    size = 75 + 25 * bag.total() * n // length
                    score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * size))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(map(repr, out))


@pytest.mark.parametrize("block_chars, cells", [(1_000_000, 1 << 22), (60, 300)])
def test_ranks_equal_scores_of_every_pair(spark, monkeypatch, block_chars, cells):
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    rng = random.Random(5)
    words = ["the", "of", "And", "ka", "lo", "né", "日本", "tu", "so", "b2", "rare"]
    text = lambda most: " ".join(rng.choices(words, [9, 8, 7, 3, 3, 2, 2, 1, 1, 1, 0.1], k=rng.randrange(most)))
    docs = [(i, text(30)) for i in range(120)] + [(None, text(9)), (500, None), (501, ""), (502, "tu " * 30_000)]
    docs += [(600 + i, docs[7][1]) for i in range(9)]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, ". -"), (None, "the ka"), (22, "unheard of"), (23, "unheard")]
    rows = items + items[:4] + [(3, "tu so")]  # repeated rows count once; item 3 has two texts
    queries = {i: _terms(t) for i, t in items}
    queries[3] += ["tu", "so"]
    found = lexical_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*r, 1) for r in rows], "item_id long, text string, rank int"), top=6, block_chars=block_chars)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(repr(tuple(r)) for r in found.collect()) == _expected(docs, queries, 6)


def test_shared_neighbours_become_one_node():
    rounds, joins, left = lexical_search.share_nodes([[0, 1, 2, 3], [0, 1, 2, 4], [0, 1], [5]], 6)
    assert joins[0] == (0, 1) and left[2] == [6] and left[3] == [5] and rounds[-1] == 6 + len(joins)
    assert left[0][0] == left[1][0] == 7  # 0, 1 and 2 are added up once


@pytest.mark.parametrize("empty", ["docs", "queries"])
def test_empty_tables_give_no_rows(spark, empty):
    none = spark.createDataFrame([], "doc_id long, item_id string, text string")
    some = spark.createDataFrame([(1, "a", "one two")], none.schema)
    assert lexical_search.search(none if empty == "docs" else some, none if empty == "queries" else some).count() == 0
