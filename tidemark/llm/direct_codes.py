"""Directly addressable codes: integers of varying size with access to any one of them.

Each number is cut into bytes, the lowest first.  Level 0 holds the first byte of every number,
and a bitmap says which numbers go on in level 1, and so on.  A directory of counts per 64 bits
of the bitmap gives a number's place in the next level, so any number is read in a few steps
and no block is decoded.
"""

from __future__ import annotations

import numpy as np


def pack(numbers: np.ndarray) -> bytes:
    """The codes of unsigned 32-bit ``numbers``."""
    rest = np.asarray(numbers, np.uint64)
    levels = []
    while True:
        more = rest > 255
        words = np.packbits(np.pad(more, (0, -len(more) % 64)), bitorder="little").view("<u8")
        ranks = np.cumsum(np.bitwise_count(words), dtype="<u4") - np.bitwise_count(words)
        levels.append((len(rest), (rest & np.uint64(255)).astype(np.uint8), words, ranks.astype("<u4")))
        if not more.any():
            break
        rest = rest[more] >> np.uint64(8)
    head = np.array([len(levels), *(n for n, *_ in levels)], "<u8").tobytes()
    return head + b"".join(words.tobytes() + ranks.tobytes() + low.tobytes() for _, low, words, ranks in levels)


class DirectCodes:
    """Reads packed numbers: ``len(codes)``, ``codes[i]``, ``codes[start:end]`` or ``codes[array of places]``."""

    def __init__(self, packed: bytes):
        count = int(np.frombuffer(packed, "<u8", 1)[0])
        sizes = np.frombuffer(packed, "<u8", count, 8).astype(int).tolist()
        at, self.levels = 8 + 8 * count, []
        for n in sizes:
            words = -(-n // 64)
            self.levels.append((np.frombuffer(packed, np.uint8, n, at + 12 * words), np.frombuffer(packed, "<u8", words, at),
                                np.frombuffer(packed, "<u4", words, at + 8 * words)))
            at += 12 * words + n

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place):
        if isinstance(place, slice):
            return self._read(np.arange(*place.indices(len(self))))
        if np.ndim(place):
            return self._read(np.asarray(place))
        return int(self._read(np.array([range(len(self))[place]]))[0])

    def _read(self, at: np.ndarray) -> np.ndarray:
        value, live = np.zeros(len(at), "<u4"), np.arange(len(at))
        for shift, (low, words, ranks) in enumerate(self.levels):
            value[live] |= low[at].astype("<u4") << np.uint32(8 * shift)
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            bits = words[word]
            on = (bits >> bit) & np.uint64(1) > 0
            before = np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
            at, live = (ranks[word].astype(np.int64) + before)[on], live[on]
        return value
