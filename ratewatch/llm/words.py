"""Words, lines and their hashes over whole Arrow text columns, by array operations.

All texts of a batch lie one after another in one byte buffer, so one pass of NumPy over that
buffer finds the words of every text. Words are runs of bytes of a class; both classes here
treat every byte of a non-ASCII character alike, so no character is ever split.

Hashes are 64 bits wide: two different words (or lines, or shingles) share one with a chance
of about 5e-20 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that one round of array operations takes, unless one text alone is longer.
SLICE_BYTES = 1 << 20
_BLOCK = 1 << 19  # bytes hashed at once; longer spans are hashed one by one


def byte_class(excluded: list[range]) -> np.ndarray:
    table = np.ones(256, bool)
    for span in excluded:
        table[span.start:span.stop] = False
    return table


#: Bytes of words split at white space: all but the space and tab to carriage return.
SPACED = byte_class([range(0x20, 0x21), range(0x09, 0x0E)])
#: Bytes of words of ASCII digits, lower-case letters and any non-ASCII character.
LETTERED = byte_class([range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)])
NOT_NEWLINE = byte_class([range(0x0A, 0x0B)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_random = np.random.default_rng(20240205)
_CODE = _random.integers(0, 1 << 64, 256, np.uint64)
_FACTOR = int(_random.integers(0, 1 << 63)) * 2 + 1
_POWER = np.full(_BLOCK, _FACTOR, np.uint64)
_POWER[0] = 1
_POWER = np.cumprod(_POWER)
_INVERSE = np.full(_BLOCK, pow(_FACTOR, -1, 1 << 64), np.uint64)
_INVERSE[0] = 1
_INVERSE = np.cumprod(_INVERSE)


class Spans(NamedTuple):
    """Runs of bytes of one class: byte offsets, and the first run of each text (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each run lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the offset of each text (and the end).
    A null counts as an empty text. ``lower``: with A-Z in lower case."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.empty(0, np.uint8)
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def find_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Spans:
    """The longest runs of bytes of the class ``inside`` that stay within one text."""
    if not len(data):
        return Spans(np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64))
    member = inside[data]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    begins[borders] = member[borders]
    stops[:-1] &= ~member[1:]
    stops[borders - 1] = member[borders - 1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans ascend and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _BLOCK, "right"))
        if j <= i:
            out[i] = xxhash.xxh64_intdigest(data[base:ends[i]].tobytes())
            i += 1
            continue
        codes = _CODE[data[base:ends[j - 1]]]
        codes *= _POWER[:len(codes)]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = mixed((sums[ends[i:j] - base] - sums[at]) * _INVERSE[at])
        i = j
    return out


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of every ``size`` consecutive words of one text.
    ``first``: the first word of each text, and the end."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + count]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(owner[:count] == owner[size - 1:])
    return starts, mixed(total[starts])


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether an equal one stands before."""
    order = np.argsort(keys, kind="stable")
    equal = np.zeros(len(keys) + 1, bool)
    equal[1:-1] = keys[order[1:]] == keys[order[:-1]]
    anywhere, before = np.empty(len(keys), bool), np.empty(len(keys), bool)
    anywhere[order] = equal[1:] | equal[:-1]
    before[order] = equal[:-1]
    return anywhere, before


def within(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Keys that are equal only if both the keys and the texts they belong to are."""
    return mixed(keys + owners.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def slices(texts: pa.Array, most: int | None = None) -> Iterator[tuple[int, int]]:
    """Begin and end of parts of ``texts`` of bounded size, and of at most ``most`` texts."""
    _, offsets = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, len(texts), i + (most or len(texts)))
        yield i, j
        i = j


def in_slices(texts: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``work`` on parts of ``texts`` of bounded size, with the results put together again."""
    parts = [work(texts.slice(i, j - i)) for i, j in slices(texts)]
    return pa.concat_arrays(parts) if parts else work(texts)
