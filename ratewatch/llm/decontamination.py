"""Finding and removing benchmark text in training documents with a suffix automaton.

The normalised words of all benchmark items go into one generalised suffix automaton. A
document's words are streamed through it; after each word the automaton knows the longest
passage ending there that some item contains. Where that passage holds a whole window (13
consecutive item words, or all words of a shorter item) its words are hit.

Most training text is ruled out before the automaton sees it: a stretch can only hold a window
if each of its words follows its neighbour somewhere in the benchmark, and that is one array
lookup per word. The benchmark is broadcast in blocks of bounded size; documents are read once
per block and never shuffled, except for the few rows with hits when there are several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ratewatch.llm import words as w
from ratewatch.llm.columns import column, columns_but, free_name

WINDOW = 13
#: Benchmark words in one automaton: about 1 kB of a Python worker's memory for each.
BLOCK_WORDS = 250_000

_SPAN = StructType([StructField("begin", LongType()), StructField("end", LongType())])
_HITS = StructType([
    StructField("n_words", LongType()),
    StructField("hit_words", ArrayType(_SPAN)),
    StructField("hit_chars", ArrayType(_SPAN)),
    StructField("items", ArrayType(StringType())),
])


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, w.Spans, np.ndarray]:
    data, offsets = w.text_bytes(texts, lower=True)
    spans = w.find_spans(data, offsets, w.LETTERED)
    return data, offsets, spans, w.hash_spans(data, spans.starts, spans.ends)


class SuffixAutomaton:
    """All passages of several word sequences, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        """``items``: name and word hashes. Items without words have no windows."""
        items = [(name, hashes) for name, hashes in items if len(hashes)]
        self.words = np.unique(np.concatenate([h for _, h in items])) if items else np.empty(0, np.uint64)
        coded = [(name, np.searchsorted(self.words, h).tolist()) for name, h in items]
        self.shortest = min((min(window, len(c)) for _, c in coded), default=window)
        pairs = [a * len(self.words) + b for _, c in coded for a, b in zip(c, c[1:])]
        self.pairs = np.unique(np.array(pairs, np.int64))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, codes in coded:
            size = min(window, len(codes))
            for i in range(len(codes) - size + 1):
                state = 0
                for code in codes[i:i + size]:
                    state = self.next[state][code]
                self.windows.setdefault(state, {}).setdefault(size, set()).add(name)

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """The state for the passages of ``target`` that are no longer than ``state`` and a word."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = short
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:  # another item has this passage too
            return self._split(last, code, self.next[last][code])
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, code, self.next[last][code])
        return new

    def stretches(self, hashes: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Start and word codes of each stretch of one text that could hold a window."""
        if not len(self.words) or not len(hashes):
            return
        codes = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[codes] == hashes
        joined = np.zeros(len(hashes) + 1, bool)  # to the word before
        near = np.flatnonzero(known[1:] & known[:-1] & (owners[1:] == owners[:-1])) + 1
        if len(self.pairs):
            pairs = codes[near - 1] * len(self.words) + codes[near]
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            joined[near[self.pairs[at] == pairs]] = True
        starts = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        for a, b in zip(starts, ends):
            if b - a >= self.shortest:
                yield int(a), codes[a:b].tolist()

    def matches(self, codes: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """End, size and items of every window that occurs in ``codes``."""
        state = length = 0
        for i, code in enumerate(codes):
            while state and code not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(code, 0)
            length = length + 1 if state else 0
            at = state
            while at > 0:
                for size, names in self.windows.get(at, {}).items():
                    if size <= length:
                        yield i + 1, size, names
                at = self.link[at]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def _scan(texts: pa.Array, automaton: SuffixAutomaton) -> pa.Array:
    data, offsets, spans, hashes = _words_of(texts)
    owners = spans.owners()
    found: dict[int, tuple[list, set]] = {}
    for start, codes in automaton.stretches(hashes, owners):
        for end, size, names in automaton.matches(codes):
            hit, items = found.setdefault(int(owners[start]), ([], set()))
            hit.append((start + end - size, start + end))
            items |= names
    rows = []
    for i, n_words in enumerate(np.diff(spans.first).tolist()):
        hit, items = found.get(i, ((), ()))
        merged, first = _merge(hit), int(spans.first[i])
        chars = []
        for begin, end in merged:
            a, b = int(spans.starts[begin]), int(spans.ends[end - 1])
            skipped = int(np.count_nonzero((data[offsets[i]:a] & 0xC0) != 0x80))
            chars.append({"begin": skipped, "end": skipped + int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))})
        rows.append({
            "n_words": n_words,
            "hit_words": [{"begin": a - first, "end": b - first} for a, b in merged],
            "hit_chars": chars,
            "items": sorted(items, key=lambda name: (name is None, name)),
        })
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([
        ("n_words", pa.int64()), ("hit_words", pa.list_(span)), ("hit_chars", pa.list_(span)),
        ("items", pa.list_(pa.string())),
    ]))


def _scanner(docs: DataFrame, items: list[tuple[str, str]], window: int):
    hashed = _words_of(pa.array([text for _, text in items], pa.string()))
    first, hashes = hashed[2].first, hashed[3]
    built = SuffixAutomaton([(name, hashes[a:b]) for (name, _), a, b in zip(items, first, first[1:])], window)
    shared = docs.sparkSession.sparkContext.broadcast(built)

    def scan(texts: pa.Array) -> pa.Array:
        return w.in_slices(texts, lambda part: _scan(part, shared.value))

    # Non-deterministic, so that a filter on the hits doesn't scan each text again.
    return F.arrow_udf(scan, _HITS).asNondeterministic()


def _blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of bounded size (one item may be longer)."""
    rows = benchmark.select(column(item).cast("string"), column(text)).where(column(text).isNotNull())
    block, size = [], 0
    for name, content in rows.distinct().toLocalIterator():
        block.append((name, content))
        size += len(content) // 2 + 1  # no text has more words
        if size >= block_words:
            yield block
            block, size = [], 0
    if block or size == 0:
        yield block


def _size(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)


def _union(spans: Column) -> Column:
    """Overlapping or touching spans put together."""
    empty = F.array().cast(ArrayType(_SPAN))

    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.begin.alias("begin"), F.greatest(last.end, s.end).alias("end"))
        return F.when((F.size(done) > 0) & (s.begin <= F.try_element_at(done, F.lit(-1)).end),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), empty, add)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", into: str = "benchmark_hits", window: int = WINDOW,
                        coverage_percent: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_hit``, ``hit_chars`` (begin and
    end of each hit passage in the text, in code points), ``items`` (names of the items found,
    sorted as strings) and ``contaminated`` (hit words are at least ``coverage_percent`` of all).

    Case and everything but letters and digits are ignored. A null or empty text has no words
    and is clean, as is every document when the benchmark is empty. All items without a name are one,
    named null, which comes last. Repeated rows, of documents
    or of items, change nothing. All other columns stay; one named ``into`` is replaced."""
    scans = [_scanner(docs, block, window)(column(text)) for block in _blocks(benchmark, item, item_text, block_words)]
    hits = free_name(docs, "hits")
    if len(scans) == 1:
        found = docs.withColumn(hits, scans[0])
    else:
        key = free_name(docs, "text_key")
        digest = F.struct(F.sha2(column(text), 256).alias("sha"))
        parts = [docs.select(digest.alias(key), scan.alias(hits)).where(F.size(F.col(hits).hit_words) > 0)
                 for scan in scans]
        merged = reduce(DataFrame.unionAll, parts).distinct().groupBy(key).agg(F.struct(
            F.max(F.col(hits).n_words).alias("n_words"),
            _union(F.flatten(F.collect_list(F.col(hits).hit_words))).alias("hit_words"),
            _union(F.flatten(F.collect_list(F.col(hits).hit_chars))).alias("hit_chars"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col(hits)["items"])))).alias("items"),
        ).alias(hits))
        counted = free_name(docs, "counted")
        found = docs.withColumn(key, digest).withColumn(counted, _scanner(docs, [], window)(column(text)))
        found = found.join(merged, key, "left").withColumn(hits, F.coalesce(hits, counted))
    n_words, n_hit = F.col(hits).n_words, _size(F.col(hits).hit_words)
    result = F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), F.col(hits).hit_chars.alias("hit_chars"),
        F.col(hits)["items"].alias("items"),
        ((n_hit > 0) & (n_hit * 100 >= n_words * coverage_percent)).alias("contaminated"),
    )
    return found.select(*columns_but(docs, into), result.alias(into))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with the passages at ``spans`` (ascending, in code points) cut out."""
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substring(
        text,
        F.when(i == 0, 0).otherwise(F.try_element_at(spans, i).end).cast("int") + 1,
        (F.when(i == F.size(spans), F.length(text)).otherwise(F.try_element_at(spans, i + 1).begin)
         - F.when(i == 0, 0).otherwise(F.try_element_at(spans, i).end)).cast("int"),
    ))
    return F.when(F.size(spans) > 0, F.concat_ws("", pieces)).otherwise(text)
