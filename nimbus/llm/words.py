"""Words of many texts at once, as 64-bit hashes computed with numpy.

Texts arrive as Arrow string arrays; their bytes are hashed in place, without
a Python string per word.  A word is a run of bytes other than space and
``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = _inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, GROUP_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of up to ``limit`` bytes together (or one longer text).

    Yields the index of the first text, the bytes, and the byte bounds of each
    text in them.  A null text has no bytes.
    """
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] is not None and bounds[-1] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the word bounds of each text in them.

    Long inputs are hashed piece by piece, cut where a word begins.
    """
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    begins[heads] = ~space[heads]
    starts = np.flatnonzero(begins)
    ends_mask = ~space
    ends_mask[:-1] &= space[1:]
    tails = heads[1:] - 1
    ends_mask[tails] = ~space[tails]
    ends = np.flatnonzero(ends_mask) + 1
    word_bounds = np.searchsorted(starts, bounds)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + GROUP_BYTES, "right")))
        piece = data[origin : ends[to - 1]]
        powers, inverses = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * powers[: len(piece)], out=sums[1:])
        hashes[at:to] = (sums[ends[at:to] - origin] - sums[starts[at:to] - origin]) * inverses[starts[at:to] - origin]
        at = to
    return mix(hashes), word_bounds


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` consecutive words; shorter texts have none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct ``size``-word shingles; a shorter text is one shingle, an empty one none."""
    return np.unique(windows(words, min(size, len(words)) or 1))
