"""Hashes of words and word shingles for whole Arrow batches of texts.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return, with A-Z in
lower case. All hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are worked off in runs of about this size, which bounds the memory; a longer text is one run
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """For every byte: its hash value (A-Z as a-z), and whether it separates words."""
    codes = np.arange(256)
    folded = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    return mixed(folded + _U(1)), (codes == 32) | ((codes >= 9) & (codes <= 13))


_VALUES, _BREAKS = _byte_values()
_powers = np.ones(1, _U), np.ones(1, _U)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = [np.full(size, b, _U) for b in (_BASE, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.multiply.accumulate(s) for s in steps)
    return _powers


def _hash_words(data: np.ndarray, starts_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data``, and how many words come before each text (and in all)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BREAKS[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = starts_at[:-1][starts_at[:-1] < len(data)]  # words end where their text does
    first[edges] = inside[1:-1][edges]
    before = edges[edges > 0]
    last[before - 1] = inside[1:-1][before - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_VALUES[data] * powers[:len(data)], out=sums[1:])
    hashes = mixed((sums[end] - sums[begin]) * inverses[begin] + (end - begin).astype(_U))
    return hashes, np.searchsorted(begin, starts_at)


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; none for NULL."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    filled = np.diff(bounds) > 0
    if texts.null_count:
        filled &= texts.is_valid().to_numpy(zero_copy_only=False)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, side="right")) - 1)
        hashes, counts = _hash_words(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        for i in range(to - at):
            yield hashes[counts[i]:counts[i + 1]] if filled[at + i] else hashes[:0]
        at = to


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole sequence when it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, _U)
    for i in range(width):
        total = mixed(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)
