"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair merges have a useful property: cut the last token off an encoding, and what is left is
the encoding of the shorter text. So the encoding of each prefix is that of an earlier prefix
and one more token, and that token is the only piece that ends there and stands next to the
other one in an encoding. With the count stored for every prefix, questions about budgets and
truncation are lookups; nothing is encoded again.

Pieces don't reach across the start of a word, so texts are cut there and each distinct word is
worked out once per task, with the words in order, so that those with a common beginning share
its counts.
"""

from __future__ import annotations

import os
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ratewatch.llm import words as w
from ratewatch.llm.columns import column, columns_but

_SPACE = "▁"  # how the tokenizer's pieces write a space
_KEPT_WORDS = 1_000_000  # distinct words remembered by a task


class PrefixCounter:
    """Token counts of all prefixes of words, for a byte-pair model with byte fallback."""

    def __init__(self, model: str):
        spec = ModelProto()
        with open(model, "rb") as file:
            spec.ParseFromString(file.read())
        spec.normalizer_spec.add_dummy_prefix = False  # else no piece could be tried on its own
        self._library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        size = self._library.get_piece_size()
        special = (self._library.is_control, self._library.is_unknown, self._library.is_byte, self._library.is_unused)
        pieces = {self._library.id_to_piece(i): i for i in range(size) if not any(f(i) for f in special)}
        if any(_SPACE in p.lstrip(_SPACE) or (len(p) > 1 and "\n" in p) for p in pieces):
            raise ValueError(f"{model} has pieces that reach across words")
        self._longest = max(map(len, pieces))
        self._pieces = ahocorasick.Automaton()
        for piece, i in pieces.items():
            self._pieces.add_word(piece, (len(piece), i))
        self._pieces.make_automaton()
        self._neighbours: dict[int, bool] = {}
        self._known: dict[int, bytes] = {}

    def _adjacent(self, before: int, piece: int) -> bool:
        """Whether the encoding of both pieces' text is these two pieces. ``before`` is -1 at the
        start of a word and after a character without a piece, where nothing can merge."""
        wanted = [piece] if before < 0 else [before, piece]
        text = "".join(map(self._library.id_to_piece, wanted))
        known = self._neighbours[before << 32 | piece] = self._library.encode(text) == wanted
        return known

    def _count(self, words: list[str]) -> dict[str, bytes]:
        """For each word, the counts of its prefixes of 1, 2, ... characters, as int32."""
        out, done, last, counts = {}, "", [-1], [0]
        pieces_in, neighbours = self._pieces.iter, self._neighbours

        def spell(word: str, end: int) -> None:  # characters without a piece: a token for each byte
            for character in word[len(counts) - 1:end]:
                last.append(-1)
                counts.append(counts[-1] + len(character.encode()))

        for word in sorted(words):
            same = 0
            for x, y in zip(done, word):
                if x != y:
                    break
                same += 1
            del last[same + 1:], counts[same + 1:]
            for stop, (size, piece) in pieces_in(word, max(0, same + 1 - self._longest)):
                if stop < same:
                    continue
                if stop > same:
                    spell(word, stop)
                before = last[stop + 1 - size]
                fits = neighbours.get(before << 32 | piece)
                if self._adjacent(before, piece) if fits is None else fits:
                    last.append(piece)
                    counts.append(counts[stop + 1 - size] + 1)
                    same = stop + 1
            spell(word, len(word))
            out[word] = array("i", counts[1:]).tobytes()
            done = word
        return out

    def prefixes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token count of each prefix of each text, and where those of each text begin
        (and the end). Prefixes are of 1, 2, ... code points."""
        data, offsets = w.text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data), bool)
        space, newline = data == 0x20, data == 0x0A
        written = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        space[np.add.outer(written, np.arange(3))] = True  # pieces can't tell it from a space
        begins[1:] = (space[1:] & ~space[:-1]) | newline[1:] | newline[:-1]
        opening = offsets[:-1][np.diff(offsets) > 0]
        begins[opening] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes = w.hash_spans(data, starts, ends)
        leads = np.zeros(len(starts), bool)  # the first word of a text gets a space in front
        leads[np.searchsorted(starts, opening)] = True
        hashes[leads] = w.mixed(hashes[leads])
        names, sample, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > _KEPT_WORDS:
            self._known.clear()
        missing = {}
        raw = data.tobytes()
        for name, i in zip(names.tolist(), sample.tolist()):
            if name not in self._known:
                word = raw[starts[i]:ends[i]].decode().replace(" ", _SPACE)
                missing[name] = (_SPACE + word, True) if leads[i] else (word, False)
        counted = self._count([word for word, _ in missing.values()])
        for name, (word, lead) in missing.items():
            self._known[name] = counted[word][4 * lead:]
        tables = [self._known[name] for name in names.tolist()]
        table = np.frombuffer(b"".join(tables), np.int32)
        sizes = np.fromiter(map(len, tables), np.int64, len(tables)) // 4
        begin = np.cumsum(sizes) - sizes
        length, begin = sizes[of], begin[of]
        whole = table[begin + length - 1].astype(np.int64)
        first = np.searchsorted(starts, offsets)
        before = np.cumsum(whole) - whole
        before -= np.repeat(np.append(before, 0)[first[:-1]], np.diff(first))
        at = np.append(0, np.cumsum(length))
        place = np.arange(at[-1]) + np.repeat(begin - at[:-1], length)
        return table[place] + np.repeat(before, length), at[first]


_counters: dict[str, PrefixCounter] = {}


def _counter(model: str) -> PrefixCounter:
    """One counter per Python worker, so that its tasks share what it has learned."""
    if model not in _counters:
        _counters[model] = PrefixCounter(model)
    return _counters[model]


def model_path(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prefix_tokens(text: Column, model: str | None = None) -> Column:
    """An array with the token count of each prefix of the text (of 1, 2, ... code points)."""
    model = model or model_path()

    def count(texts: pa.Array) -> pa.Array:
        def part(texts: pa.Array) -> pa.Array:
            counts, bounds = _counter(model).prefixes(texts)
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(counts, pa.int32()))
        return w.in_slices(texts, part)

    return F.arrow_udf(count, ArrayType(IntegerType()))(text)


def count_tokens(docs: DataFrame, budget: int = 4096, text: str = "text", model: str | None = None,
                 into: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_tokens`` of the whole text, and ``fit_chars``,
    the length in code points of the longest prefix of at most ``budget`` tokens.

    ``model`` is the path of a byte-pair model that every executor can open; by default one in
    the folder that TOKENIZER_DIR names. Counts are without begin and end tokens; names of
    special tokens in a text are ordinary text. A null or empty text has 0 tokens. Other columns
    stay; one named ``into`` is replaced."""
    model = model or model_path()

    def answer(texts: pa.Array) -> pa.Array:
        def part(texts: pa.Array) -> pa.Array:
            counts, bounds = _counter(model).prefixes(texts)
            filled = bounds[1:] > bounds[:-1]
            total, fit = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            total[filled] = counts[bounds[1:][filled] - 1]
            short = np.flatnonzero(counts <= budget)  # the last of each text is the longest that fits
            last = np.searchsorted(short, bounds[1:]) - 1
            some = (last >= 0) & filled
            fit[some] = np.maximum(short[last[some]] + 1 - bounds[:-1][some], 0)
            return pa.StructArray.from_arrays([pa.array(total), pa.array(fit)], ["n_tokens", "fit_chars"])
        return w.in_slices(texts, part)

    kind = StructType([StructField("n_tokens", LongType()), StructField("fit_chars", LongType())])
    return docs.select(*columns_but(docs, into), F.arrow_udf(answer, kind)(column(text)).alias(into))
