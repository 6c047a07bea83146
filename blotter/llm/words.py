"""Words of whole text columns as numpy arrays, and 64-bit hashes of them.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Hashing works on the UTF-8 bytes of an Arrow column at once: a word's hash is
a polynomial over per-byte random numbers, taken from running sums, so the
cost per byte is a few vectorised operations and no Python object is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTES = np.random.default_rng(20_240_601).integers(1, 2**64, 256, dtype=U64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_UNBASE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20


class Words(NamedTuple):
    """Words of n texts; those of text i are first[i] to first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    start: np.ndarray  # byte position of each word
    end: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts and ends."""
    texts = pc.fill_null(texts, "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text; a null text has none."""
    data, offsets = text_bytes(texts)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _SPACE[data]
    inside = ~gap[1:-1]
    begins, ends = inside & gap[:-2], inside & gap[2:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``fold_case`` reads A-Z as a-z."""
    table = _FOLDED if fold_case else _BYTES
    out = np.zeros(len(words.start), U64)
    up = down = np.zeros(0, U64)
    at = 0
    while at < len(out):
        base = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, base + _BLOCK, "right")))
        size = int(words.end[to - 1] - base)
        if size + 1 > len(up):
            up, down = (_powers(b, max(size + 1, min(_BLOCK, len(words.data)) + 1)) for b in (_BASE, _UNBASE))
        sums = np.zeros(size + 1, U64)
        np.cumsum(table[words.data[base : base + size]] * up[:size], out=sums[1:])
        start, end = words.start[at:to] - base, words.end[at:to] - base
        out[at:to] = (sums[end] - sums[start]) * down[start]
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; entry i covers words i to i + n - 1."""
    if len(hashes) < n:
        return np.zeros(0, U64)
    done, out, span, part = 0, None, 1, hashes
    while True:  # doubling: runs of 1, 2, 4, ... words, joined where n has that bit
        if n & span:
            if out is None:
                out = part
            else:
                short = len(hashes) - done - span + 1
                out = out[:short] * U64(pow(_BASE, span, 2**64)) + part[done : done + short]
            done += span
        if done == n:
            return mix(out)
        part = part[: len(part) - span] * U64(pow(_BASE, span, 2**64)) + part[span:]
        span *= 2
