"""Sorting suffixes by comparing hashes: no comparison reads more than a few numbers.

Prefix sums of a polynomial hash give the hash of any stretch of bytes, so a
binary search finds how far two suffixes agree in a logarithmic number of
steps. A merge sort on these comparisons runs for all groups of an array at once.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class HashedBytes:
    """Bytes with the hashes of all their stretches."""

    def __init__(self, data: np.ndarray):
        self.data, size = data, 1 << max(10, int(len(data)).bit_length())
        self.back = _powers(_INVERSE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(_BASE, size)[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def common(self, one: np.ndarray, other: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """How many bytes agree from each pair of starts on, up to ``longest``."""
        low, high = np.zeros(len(one), np.int64), longest.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes(one, one + middle) == self.hashes(other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def sort_suffixes(text: HashedBytes, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of each group.

    ``groups`` holds ascending group numbers. Returns the order and how many
    bytes each suffix in it shares with the one before; -1 at the start of a group.
    Shared bytes are compared once more in full. Should hashes have collided, plain sorting takes over.
    """
    count = len(starts)
    first = np.searchsorted(groups, groups)  # where the group begins
    size = np.searchsorted(groups, groups, side="right") - first
    order, place, width = np.arange(count), np.arange(count) - first, 1

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before b; ``ties`` is the answer for equal ones."""
        shorter = np.minimum(lengths[a], lengths[b])
        same = text.common(starts[a], starts[b], shorter)
        last = len(text.data) - 1
        byte_a, byte_b = text.data[np.minimum(starts[a] + same, last)], text.data[np.minimum(starts[b] + same, last)]
        return np.where(same < shorter, byte_a < byte_b, np.where(lengths[a] == lengths[b], ties, lengths[a] < lengths[b]))

    while count and width < size.max():
        block = place // width
        low = (block ^ 1) * width
        begin, moving = low.copy(), np.flatnonzero(low < size)
        high = np.minimum(low + width, size)
        active = moving
        while len(active):
            middle = (low[active] + high[active]) // 2
            rival = order[first[active] + middle]
            ahead = before(rival, order[active], block[active] % 2 == 1)  # of equal ones the left block comes first
            low[active] = np.where(ahead, middle + 1, low[active])
            high[active] = np.where(ahead, high[active], middle)
            active = active[low[active] < high[active]]
        target = np.arange(count)
        target[moving] = first[moving] + (block[moving] // 2) * 2 * width + place[moving] % width + low[moving] - begin[moving]
        order[target] = order.copy()
        width *= 2
    shared = np.full(count, -1, np.int64)
    inner = np.flatnonzero(place > 0)
    a, b = order[inner - 1], order[inner]
    shared[inner] = text.common(starts[a], starts[b], np.minimum(lengths[a], lengths[b]))
    longest = int(shared.max(initial=0))
    for i in range(0, len(inner), 1 << 14):
        at, part = np.arange(longest), inner[i:i + (1 << 14)]
        inside, last = at < shared[part, None], len(text.data) - 1
        one = text.data[np.minimum(starts[order[part - 1], None] + at, last)]
        if ((one != text.data[np.minimum(starts[order[part], None] + at, last)]) & inside).any():
            return _plain_sort(text.data.tobytes(), starts, lengths, groups)
    return order, shared


def _plain_sort(data: bytes, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [data[s:s + n] for s, n in zip(starts.tolist(), lengths.tolist())]
    order = sorted(range(len(parts)), key=lambda i: (groups[i], parts[i]))
    shared = [-1] * len(order)
    for i in range(1, len(order)):
        a, b = parts[order[i - 1]], parts[order[i]]
        if groups[order[i - 1]] == groups[order[i]]:
            shared[i] = next((j for j, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return np.array(order), np.array(shared)
