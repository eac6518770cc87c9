"""Maximal repeats from an enhanced suffix array.

The suffix array of some texts, with the lengths of the prefixes that neighbours share, spans a
tree of common-prefix intervals.  A scan with a stack visits it.  An interval whose suffixes are preceded
by different bytes is a maximal repeat: it can be extended neither to the right nor to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidemark.llm.common import mix64
from tidemark.llm.pieces import powers


def window_codes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of all substrings of ``data`` of that length."""
    up, down = powers(1 << max(12, len(data).bit_length()))
    value = mix64(np.arange(1, 257, dtype=np.uint64))[data]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value * up[:len(data)])))
    return [mix64((sums[n:] - sums[:-n]) * down[:len(data) - n + 1]) for n in lengths]


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every maximal repeat of at least ``least`` bytes: its length and all places where it begins.

    Places count bytes of the joined texts; no repeat reaches over the end of a text.  The texts are
    UTF-8, so no byte is 255.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    if len(data) < least:
        return
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes up to the end of the text
    at = np.flatnonzero(left >= least)
    _, which, times = np.unique(window_codes(data, least)[0][at], return_inverse=True, return_counts=True)
    at = at[times[which] > 1]  # other suffixes share less than ``least`` bytes with any
    if not len(at):
        return
    left, width = left[at], int(left[at].max())
    suffixes = np.lib.stride_tricks.sliding_window_view(np.concatenate((data + np.uint8(1), np.zeros(width, np.uint8))), width)[at]
    suffixes[np.arange(width) >= left[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, at, left = suffixes[order], at[order], left[order]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared = np.concatenate(([0], np.minimum(shared, np.minimum(left[1:], left[:-1])), [0]))

    first_of_text = np.isin(at, np.cumsum(sizes) - sizes)
    before = np.where(first_of_text, 255, data[at - 1])
    # how often, up to a suffix, the byte before it is another than its neighbour's
    changes = np.cumsum(np.concatenate(([False], (before[1:] != before[:-1]) | first_of_text[1:] | first_of_text[:-1])))
    roots = np.flatnonzero(shared < least)
    for lo, hi in zip(roots[:-1].tolist(), roots[1:].tolist()):
        if hi - lo < 2 or changes[lo] == changes[hi - 1]:
            continue  # inner intervals are all preceded by that one byte too
        stack: list[tuple[int, int]] = []  # (shared length, first suffix) of the open intervals
        for i, common in enumerate([*shared[lo + 1:hi].tolist(), 0], lo + 1):
            begin = i - 1
            while stack and stack[-1][0] > common:
                length, begin = stack.pop()
                if changes[begin] != changes[i - 1]:
                    yield length, at[begin:i]
            if common >= least and (not stack or stack[-1][0] < common):
                stack.append((common, begin))


def covered(texts: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """For each text the stretches that maximal repeats cover."""
    ends = np.cumsum([len(t) for t in texts])
    level = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    for length, at in maximal_repeats(texts, least):
        np.add.at(level, at, 1)
        np.subtract.at(level, at + length, 1)
    inside = np.cumsum(level[:-1]) > 0
    out = []
    for size, end in zip((len(t) for t in texts), ends.tolist()):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside[end - size:end], [False])).astype(np.int8)))
        out.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out
