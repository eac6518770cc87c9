"""Splitting texts into byte-level BPE pieces, many texts at a time.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found here from the classes of neighbouring characters, over arrays that hold a whole
chunk of texts.  Equal pieces of a chunk are then encoded once.  They are told apart by
64-bit hashes, which for the some 10**5 distinct pieces of a chunk collide with a
probability of about 10**-9.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import regex

from tidemark.llm.common import mix64

CHUNK_CHARS = 500_000
OTHER, LETTER, NUMBER, SPACE, END = range(5)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@cache
def char_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = np.arange(0x110000, dtype=np.uint32)
    points = points[(points < 0xD800) | (points > 0xDFFF)]
    text = points.tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, text):
            table[points[m.start():m.end()]] = kind
    return table


_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64; only the longest series is kept."""
    if not _powers or len(_powers[0]) < n:
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        _powers[:] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[0][:n], _powers[1][:n]


class Pieces:
    """The pieces of a chunk of texts: ``text[start:end]`` each, with the distinct ones apart.

    ``which[i]`` is the distinct piece that the i-th piece equals, ``codes`` and ``first`` the hash, in
    ascending order, and a place of each distinct piece, and ``of_text`` the number of pieces of each text.
    """

    def __init__(self, texts: list[str]):
        self.text = "\0".join(texts) + "\0"
        points = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        kind = char_classes()[points]
        kind[ends] = END
        before = np.concatenate(([END], kind[:-1])).astype(np.uint8)
        after = np.concatenate((kind[1:], [END])).astype(np.uint8)
        after_blank = np.concatenate(([False], points[:-1] == 32))
        solid = kind < SPACE
        begins = solid & (kind != before) & ~after_blank
        begins |= (kind == SPACE) & ((before != SPACE) | (after < SPACE))
        begins |= kind == END
        self._contractions(points, begins, after)
        at = np.flatnonzero(begins)
        real = kind[at] != END
        self.points = points
        self.start, self.end = at[real], np.append(at[1:], len(points))[real]
        self.of_text = np.diff(np.searchsorted(self.start, np.concatenate(([0], ends))))
        n = 1 << max(10, int(len(points)).bit_length())
        up, down = powers(n)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix64(points.astype(np.uint64) + np.uint64(1)) * up[:len(points)])))
        code = (sums[self.end] - sums[self.start]) * down[self.start]
        self.codes, self.first, self.which = np.unique(code, return_index=True, return_inverse=True)

    @staticmethod
    def _contractions(points: np.ndarray, begins: np.ndarray, after: np.ndarray) -> None:
        """'s, 't, 'm, 'd, 're, 've and 'll are pieces where a lone ' begins a run."""
        at = np.flatnonzero((points == 39) & begins & (after == LETTER))
        if not len(at):
            return
        one, two = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 2
        at, size = at[size > 0], size[size > 0]
        begins[at + 1] = False
        begins[at + 1 + size] = True

    def strings(self, distinct: np.ndarray) -> list[str]:
        at = self.first[distinct]
        return [self.text[s:e] for s, e in zip(self.start[at].tolist(), self.end[at].tolist())]


_CUT = regex.compile(r"\S(?=\s)")


def cut_text(text: str, special: regex.Pattern | None, size: int = CHUNK_CHARS) -> Iterator[str]:
    """``text`` in parts that are split into the same pieces apart as together.

    Special tokens are parts of their own.  A long text is cut where white space follows
    something else, which is always a border of pieces.
    """
    parts = [text] if special is None or not special.search(text) else special.split(text)
    for part in parts:
        while len(part) > size and (m := _CUT.search(part, size)):
            yield part[:m.end()]
            part = part[m.end():]
        if part:
            yield part


def chunks(texts: list[str], special: regex.Pattern | None, size: int = CHUNK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts in order, in lists of about ``size`` characters, with the text each belongs to."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for part in cut_text(text, special, size):
            owners.append(i)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts
