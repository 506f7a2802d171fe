"""Suffix arrays by prefix doubling, and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. ``text`` must end in a unique smallest symbol, 0.

    Suffixes are ranked by their first ``depth`` symbols. As many ranks as fit into one
    integer, each ``depth`` further on, rank them by several times as many. Only suffixes
    that still share their rank are sorted again.
    """
    n, depth = len(text), 1
    rank = (np.cumsum(np.bincount(text) > 0) - 1)[text]
    order, first, shared = np.arange(n), np.ones(n, bool), np.arange(n)
    while len(shared):
        bits, place = max(1, int(rank.max()).bit_length()), len(shared).bit_length()
        # Sorting integers that end in their own place is much faster than argsort, but leaves room for fewer ranks.
        placed = (63 - place) // bits > 2
        count = (63 - place if placed else 63) // bits
        ranks = rank.copy()
        for k in range(1, count):
            ranks <<= bits
            ranks[:max(0, n - k * depth)] |= rank[k * depth:]
        now = order[shared]
        ranks = ranks[now]
        if placed:
            ranks = np.sort(ranks << place | np.arange(len(now)))
            by, ranks = ranks & ((1 << place) - 1), ranks >> place
        else:
            by = np.argsort(ranks)
            ranks = ranks[by]
        order[shared] = now[by]
        # ``first`` marks where another rank begins; the suffixes of a rank stay side by side.
        first[shared[1:]] = ranks[1:] != ranks[:-1]
        rank[order] = np.cumsum(first) - 1
        shared = shared[~(first & np.append(first[1:], True))[shared]]
        depth *= count
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text position, the suffix before its own in ``order`` and how many symbols both share.

    ``text`` holds bytes plus one, and 0 at its end. If both suffixes follow the same symbol, the count is one less than at the
    position before. Only the others are compared, eight bytes at a time.
    """
    n = len(text)
    previous = np.full(n, n - 1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (at == 0) | (previous == 0) | (text[at - 1] != text[previous - 1])
    padded = np.concatenate([text.astype(np.uint64), np.zeros(8, np.uint64)])
    eight = np.zeros(n, np.uint64)
    for k in range(8):
        eight |= (padded[k:n + k] & np.uint64(255)) << np.uint64(8 * k)
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(fresh & (at != n - 1))
    while len(open_):
        a, b = open_ + shared[open_], previous[open_] + shared[open_]
        inside = np.maximum(a, b) < n
        open_, a, b = open_[inside], a[inside], b[inside]
        different = eight[a] ^ eight[b]
        low = different & (~different + np.uint64(1))
        equal = np.where(different == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[open_] += equal
        open_ = open_[equal == 8]
    reach = np.maximum.accumulate(np.where(fresh, at + shared, 0))
    return previous, np.maximum(reach - at, 0)
