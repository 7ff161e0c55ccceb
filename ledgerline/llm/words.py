"""Hashes of the words in a text, many at a time."""

from __future__ import annotations

import numpy as np

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])  # ASCII white space separates words
_RANDOM = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.where(SPACES, np.uint64(0), _RANDOM)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_STEP = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.full(max(n, 64), _STEP, np.uint64))
    return _powers


def word_spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACES[text], [True])).view(np.int8)))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, fold: bool = False) -> np.ndarray:
    """64-bit hash of each word of a UTF-8 text, in order; ``fold`` takes A to Z as a to z."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    first = starts[0]
    at = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    longest = int((ends - starts).max())
    values = (_FOLDED if fold else _BYTES)[data[first:]] * _power(longest + 1)[np.minimum(at, longest)]
    return mixed(np.add.reduceat(values, starts - first))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(_STEP) + words[i:i + n]
    return mixed(out)
