"""Word hashes of whole texts, computed on arrays inside a task.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
ASCII capitals count as small letters.  A text's words become one array of
64-bit hashes without building a Python object per word.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A 64-bit value for each byte of a word, 0 for bytes between words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        values[first : last + 1] = 0
    return values


_BYTES = _byte_values()
_ODD = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


class WordHasher:
    """Hashes the words of one text after another, keeping its tables of powers."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def __call__(self, text: bytes | None) -> np.ndarray:
        """One hash per word, in order; a null text has none."""
        codes = np.frombuffer(text or b"", np.uint8)
        n = len(codes)
        if n >= len(self._powers):
            size = 2 * n + 1
            self._powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _ODD)])
            self._inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE)])
        values = _BYTES[codes]
        inside = np.r_[False, values != 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        # Word sums of byte value times power of the position, shifted to the word's start.
        sums = np.r_[np.uint64(0), np.cumsum(values * self._powers[:n])]
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])


def gram_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """For every start, one hash of the words at ``offsets`` from it."""
    n = len(words) - max(offsets)
    if n <= 0:
        return np.empty(0, np.uint64)
    factors = mix(np.arange(1, len(offsets) + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for factor, offset in zip(factors, offsets):
        total += words[offset : offset + n] * factor
    return mix(total)
