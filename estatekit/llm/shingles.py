"""Sets of hashed word shingles, computed on a text's bytes at once."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(range(256)).translate(bytes(range(256)).replace(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.cumprod(np.full(1 << 10, _STEP))]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def located_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of UTF-8 text, with A-Z lower-cased, and where it starts and ends.

    Words are runs without white space.
    """
    data = np.frombuffer(data.translate(_LOWER), np.uint8)
    at = np.flatnonzero(~_SPACE[data])
    if not len(at):
        return np.zeros(0, np.uint64), at, at
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    after = np.append(first[1:], len(at))
    place = np.arange(len(at)) - np.repeat(first, after - first)
    longest = int(place.max()) + 1
    if longest > len(_POWERS[0]):
        _POWERS[0] = np.cumprod(np.full(2 * longest, _STEP))
    return mixed(np.add.reduceat(_BYTE[data[at]] * _POWERS[0][place], first)), at[first], at[after - 1] + 1


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z lower-cased; words are runs without white space."""
    return located_words(text.encode("utf-8", "surrogatepass"))[0]


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    A shorter text gives its whole sequence as one shingle, and a text without words none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    n = min(words, len(h))
    total = np.full(len(h) - n + 1, np.uint64(n))
    for i in range(n):
        total = mixed(total * _STEP + h[i:len(h) - n + 1 + i])
    return np.unique(total)
