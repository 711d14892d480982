"""Ranked lexical search of many queries at once, sharing what their term sets have in common.

All queries of a block are answered in one pass over the documents. Common words occur in most of
them, so their part of the score is added up once: terms of each query stand in one order, most
shared first, and neighbours that several queries have in common are joined to a node, then
neighbouring nodes, until nothing is shared. That gives a graph in which every node is the sum of
two earlier ones and every query the sum of a few nodes.

A task scores documents in batches. An accumulator row per node holds the partial score of each
document of the batch; each row is worked out once, in the order of the graph, and the queries then
add up their nodes. A task keeps only the best documents per query.

The score is BM25 in whole numbers, so ties and sums don't depend on the order of adding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ratewatch.llm import words as w
from ratewatch.llm.columns import column

#: Characters of queries that are answered in one pass over the documents.
BLOCK_CHARS = 1_000_000
_CELLS = 1 << 22  # partial scores that a task holds at once

_LONGS = ArrayType(LongType())


class Plan(NamedTuple):
    """Queries as sums over shared nodes. The first nodes are leaves: a term, times its repeats."""

    items: pa.Array
    terms: np.ndarray  # sorted hashes of all terms
    leaf_term: np.ndarray
    leaf_times: np.ndarray
    rounds: np.ndarray  # first node of each round of joins, and the end
    left: np.ndarray
    right: np.ndarray
    query_nodes: np.ndarray
    query_start: np.ndarray


def share_nodes(queries: list[list[int]], leaves: int) -> tuple[list[int], list[tuple[int, int]], list[list[int]]]:
    """Joins neighbours that several queries have until none are left: the bounds of the rounds,
    the two parts of each new node, and the nodes that each query still adds up."""
    rounds, joins = [leaves], []
    while True:
        seen = Counter(pair for q in queries for pair in set(zip(q, q[1:])))
        new: dict[tuple[int, int], int] = {}
        shorter = []
        for q in queries:
            i, out = 0, []
            while i < len(q):
                here, after = seen[tuple(q[i:i + 2])], seen[tuple(q[i + 1:i + 3])]
                if here > 1 and here >= after:
                    out.append(new.setdefault((q[i], q[i + 1]), rounds[-1] + len(new)))
                    i += 2
                else:
                    out.append(q[i])
                    i += 1
            shorter.append(out)
        if not new:
            return rounds, joins, queries
        queries = shorter
        joins += new
        rounds.append(rounds[-1] + len(new))


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and the first term of each text (and the end)."""
    data, offsets = w.text_bytes(texts, lower=True)
    spans = w.find_spans(data, offsets, w.LETTERED)
    return w.hash_spans(data, spans.starts, spans.ends), spans.first


def _plan(block: pa.Table) -> pa.Table:
    """The plan of one block of queries, as a table of one row."""
    hashes, first = _hashes(block["text"].combine_chunks())
    terms, codes = np.unique(hashes, return_inverse=True)
    query = np.repeat(np.arange(len(block)), np.diff(first))
    pairs, times = np.unique(np.stack([query, codes]), axis=1, return_counts=True)
    leaves, leaf = np.unique(np.stack([pairs[1], times]), axis=1, return_inverse=True)
    uses = np.bincount(leaf, minlength=leaves.shape[1])
    order = np.lexsort((leaf, -uses[leaf], pairs[0]))  # by query, the most shared leaves first
    bounds = np.searchsorted(pairs[0][order], np.arange(len(block) + 1))
    queries = [leaf[order][a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    rounds, joins, queries = share_nodes(queries, leaves.shape[1])
    found = {
        "terms": terms.view(np.int64), "leaf_term": leaves[0], "leaf_times": leaves[1], "rounds": rounds,
        "left": [a for a, _ in joins], "right": [b for _, b in joins],
        "query_nodes": [n for q in queries for n in q], "query_start": np.cumsum([0, *map(len, queries)]),
    }
    columns = [pa.array([block["item"].to_pylist()], pa.list_(block["item"].type))]
    columns += [pa.array([np.asarray(v, np.int64)], pa.list_(pa.int64())) for v in found.values()]
    return pa.table(columns, ["items", *found])


def plans(queries: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Plan]:
    """The plans of all ``queries`` (item, text; one row per item) in blocks, each made in a task."""
    total = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(-(-total // block_chars), 1)
    schema = StructType([StructField("items", ArrayType(queries.schema["item"].dataType)),
                         *[StructField(n, _LONGS) for n in Plan._fields[1:]]])
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    for row in queries.groupBy(block.alias("block")).applyInArrow(_plan, schema).checkpoint().toLocalIterator():
        values = {n: np.array(row[n], np.int64) for n in Plan._fields[1:]}
        yield Plan(pa.array(row["items"]), **values | {"terms": values["terms"].view(np.uint64)})


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and frequency of all ``terms`` in the texts, and all terms of each text."""
    hashes, first = _hashes(texts)
    code = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[code] == hashes
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs, times = np.unique(owner[known] * len(terms) + code[known], return_counts=True)
    return pairs // len(terms), pairs % len(terms), times, np.diff(first)


def _statistics(docs: DataFrame, text: str, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and the documents that hold each of ``terms``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for i, j in w.slices(batch.column(0)):
                _, term, _, length = _postings(batch.column(0).slice(i, j - i), terms)
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += np.count_nonzero(length), length.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "n"])

    found = docs.select(column(text)).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(len(terms) + 2, np.int64)
    for row in found.collect():  # one row a term of the block
        total[row.place] = row.n
    return int(total[-2]), int(total[-1]), total[:-2]


def _partial_scores(texts: pa.Array, plan: Plan, weights: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """The score of each text (column) for each query (row)."""
    doc, term, times, length = _postings(texts, plan.terms)
    size = 75 + 25 * length * n_docs // all_terms
    parts = np.zeros((len(plan.terms), len(texts)), np.int64)
    parts[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * size[doc]))
    nodes = np.empty((plan.rounds[-1], len(texts)), np.int64)
    nodes[:plan.rounds[0]] = parts[plan.leaf_term] * plan.leaf_times[:, None]
    for a, b in zip(plan.rounds, plan.rounds[1:]):
        joined = slice(a - plan.rounds[0], b - plan.rounds[0])
        nodes[a:b] = nodes[plan.left[joined]] + nodes[plan.right[joined]]
    scores = np.zeros((len(plan.items), len(texts)), np.int64)
    filled = np.flatnonzero(np.diff(plan.query_start))
    scores[filled] = np.add.reduceat(nodes[plan.query_nodes], plan.query_start[filled], axis=0)
    return scores


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """Of the columns (query, score, document), the ``top`` best of each query."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - starts < top]


def _answer(docs: DataFrame, key: str, text: str, plan: Plan, top: int, found: StructType) -> DataFrame:
    """Each task's best documents for the queries of one plan."""
    n_docs, all_terms, holders = _statistics(docs, text, plan.terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((plan, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        rows = len(plan.terms) + int(plan.rounds[-1]) + len(plan.query_nodes) + len(plan.items)
        best = np.empty((3, 0), np.int64)
        least = np.ones(len(plan.items), np.int64)  # what a document must score to matter
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, j in w.slices(batch.column(1), max(_CELLS // rows, 1)):
                scores = _partial_scores(batch.column(1).slice(i, j - i), plan, weights, n_docs, all_terms)
                query, doc = np.nonzero(scores >= least[:, None])
                best = _best(np.concatenate([best, np.stack([query, scores[query, doc], ids[i + doc]])], axis=1), top)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == top)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays(
            [plan.items.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])], found.names)

    keyed = docs.where(column(key).isNotNull()).select(column(key).cast("long"), column(text))
    return keyed.mapInArrow(score, found)


def search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
           item_text: str = "text", top: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` best documents of each query: its ``item``, ``rank`` (from 1), the document's
    ``key`` and ``score``.

    Documents are read twice per ``block_chars`` characters of queries: for the statistics and for
    the scores. Rows of one item are one query; those repeated count once. A query without terms, or
    with none that a document has, gives no rows. A document's key is a number; one without a key
    counts in the statistics only. Repeated documents each take a rank. Equal scores rank by key.
    Empty tables give no rows."""
    asked = queries.where(column(item_text).isNotNull()).groupBy(column(item).alias("item")).agg(
        F.array_join(F.array_sort(F.collect_set(column(item_text))), "\n").alias("text")).checkpoint()
    found = StructType([StructField("item", asked.schema["item"].dataType), StructField("doc", LongType()),
                        StructField("score", LongType())])
    best = docs.sparkSession.createDataFrame([], found)
    for plan in plans(asked, block_chars):
        if len(plan.terms):
            best = best.unionByName(_answer(docs, key, text, plan, top, found))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", place).where(F.col("rank") <= top).select(
        F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")
