"""A factorisation machine that tells good text from bad.

A text's features are its hashed words (their frequencies, as a vector of length 1), its
structure (each statistic in coarse steps) and metadata columns. Besides a weight, each feature
has a short vector, and each pair of features counts by the product of their vectors. All pairs
together cost no more than one pass over the features, as the sum over pairs is half of the
squared sum less the sum of squares.

The model is fitted on a bounded sample of labelled documents, on the driver; every document is
then scored where it is read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from ratewatch.llm import host_quality
from ratewatch.llm import words as w
from ratewatch.llm.columns import column, columns_but

BUCKETS = 1 << 16
_STEPS = 16  # of each statistic
_STATISTICS = 7
_METADATA = 8  # columns at most
_SIZE = BUCKETS + (_STATISTICS + _METADATA) * _STEPS
_VECTOR = 8


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log odds of each text; every text has features."""
        x = value[:, None] * self.vectors[index]
        first = bounds[:-1]
        sums = np.add.reduceat(x, first)
        squares = np.add.reduceat((x * x).sum(axis=1), first)
        return self.bias + np.add.reduceat(value * self.weights[index], first) + ((sums**2).sum(axis=1) - squares) / 2


def _features(texts: pa.Array, metadata: list[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index and value of the features of all texts, and where those of each begin."""
    data, offsets = w.text_bytes(texts, lower=True)
    spans = w.find_spans(data, offsets, w.LETTERED)
    buckets = (w.hash_spans(data, spans.starts, spans.ends) & np.uint64(BUCKETS - 1)).astype(np.int64)
    keys, counts = np.unique(spans.owners() * BUCKETS + buckets, return_counts=True)
    owner, index = keys // BUCKETS, keys % BUCKETS
    length = np.sqrt(np.bincount(owner, counts.astype(float)**2, len(texts)))
    value = counts / length[owner]

    measured = host_quality.measure(texts)
    n = {name: measured.field(name).to_numpy().astype(float) for name in host_quality.COUNTS}
    raw, _ = w.text_bytes(texts)
    capitals = w.totals((raw >= 0x41) & (raw <= 0x5A), offsets)
    words, lines = np.maximum(n["n_words"], 1), np.maximum(n["n_lines"], 1)
    chars = np.maximum(n["word_chars"], 1)
    shares = [n["n_symbols"] / words, n["n_exclaims"] / words, n["n_dup_lines"] / lines, n["n_repeat_words"] / words,
              capitals / chars]
    steps = [np.ceil(np.minimum(s, 1) * (_STEPS - 1)) for s in shares]
    steps += [np.minimum(chars / words, _STEPS - 1), np.log2(words)]
    for values in metadata:
        steps.append(np.log2(np.maximum(values.cast(pa.float64()).fill_null(0).to_numpy(), 1)) / 2)
    owners, indexes, values = [owner], [index], [value]
    for i, step in enumerate(steps):
        owners.append(np.arange(len(texts)))
        indexes.append(BUCKETS + i * _STEPS + np.clip(np.nan_to_num(step), 0, _STEPS - 1).astype(np.int64))
        values.append(np.full(len(texts), 1.0))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(indexes)[order], np.concatenate(values)[order].astype(np.float32),
            np.searchsorted(owner[order], np.arange(len(texts) + 1)))


def _in_slices(texts: pa.Array, metadata: tuple[pa.Array, ...], work) -> pa.Array:
    at = 0

    def part(texts: pa.Array) -> pa.Array:
        nonlocal at
        mine = [m.slice(at, len(texts)) for m in metadata]
        at += len(texts)
        return work(*_features(texts, mine))

    return w.in_slices(texts, part)


def fit(examples: DataFrame, label: str, text: str, metadata: tuple[str, ...] = (), epochs: int = 6, batch: int = 64, steps: int = 800,
        rate: float = 0.05, seed: int = 5) -> FactorisationMachine:
    """Fits a model to ``examples`` by mini-batches (Adagrad, logistic loss): ``epochs`` passes, or
    more if that makes fewer than ``steps`` batches. Their features come to the driver: about
    2 kB a document."""
    def extract(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        def pack(index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> pa.Array:
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), x)
                     for x in (pa.array(index, pa.int32()), pa.array(value, pa.float32()))]
            return pa.StructArray.from_arrays(lists, ["index", "value"])
        return _in_slices(texts, columns, pack)

    kind = StructType([StructField("index", ArrayType(IntegerType())), StructField("value", ArrayType(FloatType()))])
    extracted = F.arrow_udf(extract, kind)(*map(column, (text, *metadata)))
    rows = examples.select(column(label).cast("double").alias("label"), extracted.alias("f")).select("label", "f.*").toArrow()
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(_SIZE, np.float32), rng.normal(0, 0.01, (_SIZE, _VECTOR)).astype(np.float32))
    if not rows.num_rows:
        return model
    labels = rows["label"].to_numpy()
    lists = [rows[c].combine_chunks() for c in ("index", "value")]
    bounds = lists[0].offsets.to_numpy().astype(np.int64)
    indexes, values = (x.values.to_numpy() for x in lists)
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    seen = [np.full(_SIZE, 1e-2, np.float32), np.full((_SIZE, _VECTOR), 1e-2, np.float32)]
    for _ in range(max(epochs, -(-steps * batch // len(labels)))):
        for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // batch)):
            sizes = (bounds[chosen + 1] - bounds[chosen])
            ends = np.append(0, np.cumsum(sizes))
            at = np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends[:-1], sizes)
            index, value, owner = indexes[at], values[at], np.repeat(np.arange(len(chosen)), sizes)
            wrong = (1 / (1 + np.exp(-model.score(index, value, ends))) - labels[chosen]) / len(chosen)
            slope = (wrong[owner] * value).astype(np.float32)
            x = value[:, None] * model.vectors[index]
            slopes = slope[:, None] * (np.add.reduceat(x, ends[:-1])[owner] - x)
            used, place = np.unique(index, return_inverse=True)
            for table, squares, each in ((model.weights, seen[0], slope), (model.vectors, seen[1], slopes)):
                change = np.zeros((len(used), *each.shape[1:]), np.float32)
                np.add.at(change, place, each)
                squares[used] += change**2
                table[used] -= rate * change / np.sqrt(squares[used])
            model.bias -= rate * float(wrong.sum())
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
                  metadata: tuple[str, ...] = (), sample: int = 20_000, into: str = "score") -> DataFrame:
    """``docs`` with a column ``into``: the chance (0 to 1) that the label is 1.

    ``labelled`` has ``key`` and ``label`` (0 or 1) of the documents to learn from; of those with
    a label, the ``sample`` first in a fixed random order are used. ``metadata`` are numeric
    columns that also count. A null text is scored as an empty one, null metadata as 0. Repeated
    rows get equal scores. Without labels every score is near 0.5. Other columns stay; one named
    ``into`` is replaced."""
    chosen = labelled.select(column(key).alias("key"), column(label).alias("label")).where(
        "label is not null and key is not null").distinct().orderBy(F.xxhash64("key"), "key", "label").limit(sample)
    texts = docs.select(column(key).alias("key"), column(text).alias("text"),
                        *[column(m).cast("double").alias(f"m{i}") for i, m in enumerate(metadata)])
    examples = texts.join(F.broadcast(chosen), "key")  # at most ``sample`` rows
    model = fit(examples, "label", "text", tuple(f"m{i}" for i in range(len(metadata))))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        return _in_slices(texts, columns, lambda *f: pa.array(1 / (1 + np.exp(-shared.value.score(*f).astype(float)))))

    def chance(*columns: str) -> Column:
        return F.arrow_udf(score, DoubleType())(*[column(c) for c in columns])

    return docs.select(*columns_but(docs, into), chance(text, *metadata).alias(into))
