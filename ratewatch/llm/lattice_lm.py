"""Document likelihood under a lattice of subword segmentations.

A word's probability is summed over every way to write it with the pieces of an existing
tokenizer vocabulary, by a forward recursion in log space. The vocabulary's own scores are ranks,
so they only start the estimate: all distinct training words are segmented with them and the
pieces' frequencies become their log probabilities. Words that the training text holds have one
more arc in their lattice, across the whole word, weighted by their count less a discount; what
the discounts free up is the weight of the pieces (absolute discounting).

The count of every distinct word of the corpus is kept in a table, and each is scored once. The
most frequent words, a fixed number, are broadcast; a document looks them up where it is read.
Only its rarer words, none of which is frequent enough to overload a task, are joined by shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ratewatch.llm import words as w
from ratewatch.llm.columns import column, columns_but, free_name
from ratewatch.llm.token_prefixes import model_path

_SPACE = "▁"
_DISCOUNT = 0.75
_SMOOTHING = 0.5  # added to the count of each piece, so that none is impossible
_NORMAL, _UNIGRAM = 1, 1  # codes of ordinary pieces and of unigram models in a vocabulary file
FREQUENT_WORDS = 200_000  # 24 bytes each, sent to every executor
_SLICE = 1 << 24


def _split(texts: pa.Array) -> tuple[np.ndarray, w.Spans, np.ndarray]:
    data, offsets = w.text_bytes(texts, lower=True)
    spans = w.find_spans(data, offsets, w.SPACED)
    return data, spans, w.hash_spans(data, spans.starts, spans.ends)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each part of the texts, with their number in training texts."""
    for batch in batches:
        _, offsets = w.text_bytes(batch["text"])
        i = 0
        while i < len(offsets) - 1:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _SLICE, "right")) - 1)
            data, spans, hashes = _split(batch["text"].slice(i, j - i))
            training = batch["training"].slice(i, j - i).to_numpy(zero_copy_only=False)
            names, sample, of = np.unique(hashes, return_index=True, return_inverse=True)
            counts = np.bincount(of, weights=training[spans.owners()], minlength=len(names))
            starts, sizes = spans.starts[sample], (spans.ends - spans.starts)[sample]
            ends = np.append(0, np.cumsum(sizes))
            letters = data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(names), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([texts.cast(pa.binary()), pa.array(counts.astype(np.int64))], ["word", "n"])
            i = j


def _spell(word: bytes) -> str:
    return _SPACE + word.decode(errors="replace")


class Lattice:
    """Piece log probabilities (natural), and the weight of whole words."""

    def __init__(self, pieces: dict[str, float], spelled: float, tokens: int, distinct: int):
        """``spelled``: log probability of a byte of a character without a piece; ``tokens`` and
        ``distinct``: those of the training text."""
        self._pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._byte, self._tokens = spelled, tokens
        self._rest = math.log(_DISCOUNT * distinct / tokens) if tokens and distinct else 0.0

    def segmentations(self, text: str) -> float:
        """Log of the summed probability of all ways to write ``text`` with pieces."""
        forward: list[float | None] = [0.0] + [None] * len(text)

        def spell(end: int) -> None:
            i = end
            while forward[i] is None:
                i -= 1
            for i in range(i, end):
                forward[i + 1] = forward[i] + self._byte * len(text[i].encode())

        for stop, (size, score) in self._pieces.iter(text):
            begin, end = stop + 1 - size, stop + 1
            if forward[begin] is None:
                spell(begin)
            score += forward[begin]
            have = forward[end]
            if have is None:
                forward[end] = score
            elif have > score:
                forward[end] = have + math.log1p(math.exp(score - have))
            else:
                forward[end] = score + math.log1p(math.exp(have - score))
        if forward[-1] is None:
            spell(len(text))
        return forward[-1]

    def word(self, text: str, count: int) -> float:
        """Log10 of the probability of a word that the training text holds ``count`` times."""
        score = self._rest + self.segmentations(text)
        if count > 0:
            whole = math.log((count - _DISCOUNT) / self._tokens)
            low, high = sorted((score, whole))
            score = high + math.log1p(math.exp(low - high))
        return score / math.log(10)


def _vocabulary(model: str) -> ModelProto:
    spec = ModelProto()
    with open(model, "rb") as file:
        spec.ParseFromString(file.read())
    spec.normalizer_spec.add_dummy_prefix = False
    return spec


def learn_pieces(words: DataFrame, model: str, rounds: int = 2) -> tuple[dict[str, float], float]:
    """Log probability of each piece of the vocabulary, and of a byte without one, from the best
    segmentation of each distinct word in ``words`` (word). The result has one number a piece."""
    spec = _vocabulary(model)
    names = [p.piece for p in spec.pieces if p.type == _NORMAL]
    ranks = sorted(names, key=lambda name, score={p.piece: p.score for p in spec.pieces}: -score[name])
    scores = {name: -math.log(rank + 2) for rank, name in enumerate(ranks)}
    byte = -math.log(len(names) * 100)
    for _ in range(rounds):
        spec.trainer_spec.model_type = _UNIGRAM
        for piece in spec.pieces:
            piece.score = scores.get(piece.piece, byte)
        rescored = spec.SerializeToString()

        def segment(batches: Iterator[pa.RecordBatch], rescored: bytes = rescored) -> Iterator[pa.RecordBatch]:
            library = sentencepiece.SentencePieceProcessor(model_proto=rescored)
            used = np.zeros(library.get_piece_size(), np.int64)
            for batch in batches:
                for pieces in library.encode(list(map(_spell, batch["word"].to_pylist())), num_threads=1):
                    for piece in pieces:
                        used[piece] += 1
            found = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(used[found])], ["piece", "n"])

        used = words.select("word").mapInArrow(segment, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
        counts = {spec.pieces[row.piece].piece: row.n for row in used.collect()}
        total = sum(counts.values()) + _SMOOTHING * (len(names) + 256)
        scores = {name: math.log((counts.get(name, 0) + _SMOOTHING) / total) for name in names}
        byte = math.log(_SMOOTHING / total)
    return scores, byte


def _scored_words(words: DataFrame, lattice: tuple) -> DataFrame:
    """``words`` (word, n) as hash, n and the log10 probability."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Lattice(*lattice)
        for batch in batches:
            data = batch["word"].to_pylist()
            joined = np.frombuffer(b"".join(data), np.uint8)
            ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
            hashes = w.hash_spans(joined, np.append(0, ends)[:-1], ends)
            scores = [model.word(_spell(word), n) for word, n in zip(data, batch["n"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["n"], pa.array(scores, pa.float64())], ["word", "n", "score"])

    return words.mapInArrow(score, "word long, n long, score double")


_RARE = StructType([StructField("word", LongType()), StructField("times", LongType())])
_LOOKED_UP = StructType([
    StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("logs", DoubleType()),
    StructField("score", DoubleType()), StructField("rare", ArrayType(_RARE)),
])


def _look_up(frequent: DataFrame):
    """A function of the text: sums over its frequent words, and a list of its other words."""
    table = frequent.toArrow()
    names = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    n, score = table["n"].to_numpy()[order], table["score"].to_numpy()[order]
    shared = frequent.sparkSession.sparkContext.broadcast((names[order], n, score))

    def look_up(texts: pa.Array) -> pa.Array:
        names, n, score = shared.value

        def part(texts: pa.Array) -> pa.Array:
            _, spans, hashes = _split(texts)
            owners = spans.owners()
            at = np.minimum(np.searchsorted(names, hashes), max(len(names) - 1, 0))
            found = names[at] == hashes if len(names) else np.zeros(len(hashes), bool)
            owner, at = owners[found], at[found]
            rest = np.lexsort((hashes[~found], owners[~found]))
            who, word = owners[~found][rest], hashes[~found][rest]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (who[1:] != who[:-1])
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(word)))
            rare = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(who[first], np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(word[first].view(np.int64)), pa.array(times, pa.int64())], _RARE.names))
            size = len(texts)
            return pa.StructArray.from_arrays([
                pa.array(np.diff(spans.first), pa.int64()),
                pa.array(np.bincount(owner, n[at] > 0, size).astype(np.int64)),
                pa.array(np.bincount(owner, np.log10(n[at] + 1.0), size)),
                pa.array(np.bincount(owner, score[at], size)), rare], _LOOKED_UP.names)

        return w.in_slices(texts, part)

    return F.arrow_udf(look_up, _LOOKED_UP)


def _least_count(words: DataFrame, most: int) -> int:
    """A count that at most ``most`` words reach, from the number of words at each count. Counts
    are cut to three digits, so there are some thousand different ones at most."""
    unit = F.pow(F.lit(10.0), F.greatest(F.floor(F.log10("n")) - 2, F.lit(0)))
    steps = words.groupBy((F.floor(F.col("n") / unit) * unit).cast("long").alias("n")).count().collect()
    least = 1 << 62
    for step in sorted(steps, key=lambda s: -s["n"]):
        most -= step["count"]
        if most < 0:
            break
        least = step["n"]
    return least


def score_documents(docs: DataFrame, training: Column, text: str = "text", into: str = "likelihood",
                    model: str | None = None, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` without its text, with a struct column ``into``: ``n_tokens``, ``n_known``
    (tokens that the training text has), ``train_tokens``, ``base_score`` (log10 probability by
    word counts plus one) and ``score`` (log10 probability by the lattice).

    ``training`` says which rows to learn from. Tokens are the words between white space, with
    A-Z in lower case, and one end for each text; a null text only has the end. ``model`` is the
    path of a vocabulary that the driver can open, by default in the folder that TOKENIZER_DIR
    names. Repeated rows count as often as they occur. Other columns stay; one named ``into`` is
    replaced. Without training rows, the vocabulary's ranks alone give the score."""
    model = model or model_path()
    learn = F.coalesce(training, F.lit(False))
    read = docs.select(column(text).alias("text"), learn.alias("training"))
    words = read.mapInArrow(_distinct_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    known = words.where("n > 0")
    ends = read.where("training").count()
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, distinct = total.tokens + ends, total.words + (ends > 0)
    pieces, byte = learn_pieces(known, model, rounds=2 if total.words else 0)
    scored = _scored_words(words, (pieces, byte, tokens, distinct)).checkpoint()

    filler = free_name(docs, "none")
    kept = F.struct(*columns_but(docs, into, text), F.lit(0).alias(filler)).alias("kept")
    frequent = scored.where(F.col("n") >= _least_count(known, frequent_words))
    # Checkpointed, so that the row numbers stay the same for both uses.
    found = docs.select(kept, _look_up(frequent)(column(text)).alias("f")).select(
        "kept", "f.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    rare = found.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(scored, "word")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"),
        F.sum(F.col("times") * F.col("score")).alias("rare_score"))
    none, size = F.lit(0), F.col("n_tokens") + 1
    result = F.struct(
        size.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", none) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + math.log10(ends + 1)
         - size * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))
         + math.log10((ends or 1) / max(tokens, 1))).alias("score"))
    return found.join(sums, "row", "left").select("kept.*", result.alias(into)).drop(filler)
