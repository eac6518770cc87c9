"""A word list with token ids, compiled into a minimal acyclic transducer.

Words that end alike share their last states.  Every edge carries a number, and the
numbers along a word's path add up to the word's place in the sorted list, which is where
its token ids stand.  The whole lexicon is one block of bytes that is read by mapping it
into memory.
"""

from __future__ import annotations

import json
import tempfile

import numpy as np

_FIELDS = {"alphabet": "<u4", "edges": "<i8", "target": "<i4", "number": "<i4", "final": "|u1",
           "id_start": "<i4", "ids": "<u4"}


def compile_lexicon(ids_of: dict[str, list[int]]) -> bytes:
    """The packed transducer of ``ids_of``, a word's token ids by the word."""
    words = sorted(ids_of)
    alphabet = sorted({ord(c) for w in words for c in w})
    symbol = {chr(c): i for i, c in enumerate(alphabet)}
    final: list[int] = [0]
    out: list[dict[int, int]] = [{}]  # state 0 is the start
    known: dict[tuple, int] = {}
    order: list[int] = []  # states once no later word can change them, children first
    path: list[tuple[int, int]] = []  # the last word's edges whose ends may still change

    def settle(keep: int) -> None:
        while len(path) > keep:
            parent, sym = path.pop()
            child = out[parent][sym]
            shape = (final[child], tuple(out[child].items()))
            same = known.setdefault(shape, child)
            if same == child:
                order.append(child)
            out[parent][sym] = same

    last = ""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        settle(shared)
        state = out[path[-1][0]][path[-1][1]] if path else 0
        for c in word[shared:]:
            out.append({})
            final.append(0)
            out[state][symbol[c]] = len(out) - 1
            path.append((state, symbol[c]))
            state = len(out) - 1
        final[state] = 1
        last = word
    settle(0)
    order.append(0)

    place = {s: i for i, s in enumerate(reversed(order))}  # the start comes first
    size, rows = {}, []
    for state in order:
        n = final[state]
        for sym, child in out[state].items():
            rows.append((place[state] * len(alphabet) + sym, place[child], n))
            n += size[child]
        size[state] = n
    rows.sort()
    ids = [ids_of[w] for w in words]
    keys, targets, numbers = zip(*rows) if rows else ((), (), ())
    arrays = {"alphabet": alphabet, "edges": keys, "target": targets, "number": numbers,
              "final": [final[s] for s in reversed(order)],
              "id_start": np.concatenate(([0], np.cumsum([len(x) for x in ids]))), "ids": [i for x in ids for i in x]}
    blocks = {k: np.asarray(v, _FIELDS[k]).tobytes() for k, v in arrays.items()}
    head = json.dumps({k: len(b) for k, b in blocks.items()}).encode().ljust(256)
    return head + b"".join(b.ljust(-(-len(b) // 8) * 8, b"\0") for b in blocks.values())


class Lexicon:
    """A packed lexicon, mapped into memory."""

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(packed)
            f.flush()
            mapped = np.memmap(f, np.uint8, "r")
        at = 256
        for name, size in json.loads(bytes(mapped[:256])).items():
            setattr(self, name, mapped[at:at + size].view(_FIELDS[name]))
            at += -(-size // 8) * 8

    def find(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place in the word list of each ``points[start:end]``, or -1. All words take each step together."""
        found = np.full(len(start), -1, np.int64)
        if not len(self.edges):
            return found
        live, state, number = np.arange(len(start)), np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        at = start.copy()
        while len(live):
            done = at == end[live]
            over = done & (self.final[state] > 0)
            found[live[over]] = number[over]
            live, state, number, at = live[~done], state[~done], number[~done], at[~done]
            sym = np.minimum(np.searchsorted(self.alphabet, points[at]), len(self.alphabet) - 1)
            key = state * len(self.alphabet) + sym
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            ok = (self.alphabet[sym] == points[at]) & (self.edges[edge] == key)
            live, edge = live[ok], edge[ok]
            state, number, at = self.target[edge].astype(np.int64), number[ok] + self.number[edge], at[ok] + 1
        return found
