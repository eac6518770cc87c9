"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Texts are given as windows of equal length.  Everything works on a whole batch of windows at
a time, so a step of the network is a few matrix products.
"""

from __future__ import annotations

import numpy as np

PAD, LINE, LETTER, OTHER = 0, 96, 97, 98
SYMBOLS = 99


def symbols(text: str) -> np.ndarray:
    """Input numbers: printable ASCII characters have their own, the rest falls in a few classes."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 31, np.where(points == 10, LINE, np.where(points >= 0xC0, LETTER, OTHER)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags every character of a window; ``weights`` holds all parameters by name."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 1, weights: dict[str, np.ndarray] | None = None):
        self.hidden = hidden
        if weights is None:
            rng = np.random.default_rng(seed)
            weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
            for side in "lr":
                weights[side + "in"] = rng.normal(0, 0.3, (SYMBOLS, 4 * hidden))
                weights[side + "in"][:, hidden:2 * hidden] += 1  # an open forget gate
                weights[side + "rec"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
        self.weights = {k: v.astype(np.float32) for k, v in weights.items()}

    def _run(self, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The hidden states over time, (length, windows, hidden)."""
        h = self.hidden
        source, rec = self.weights[side + "in"], self.weights[side + "rec"]
        state = np.zeros((len(x), h), np.float32)
        cell = np.zeros_like(state)
        out = np.empty((x.shape[1], len(x), h), np.float32)
        for t in range(x.shape[1]):
            z = source[x[:, t]] + state @ rec
            gates = _sigmoid(z[:, :3 * h])
            i, f, o, g = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:], np.tanh(z[:, 3 * h:])
            before, old = cell, state
            cell = f * cell + i * g
            squashed = np.tanh(cell)
            state = o * squashed
            out[t] = state
            if keep is not None:
                keep.append((i, f, o, g, before, squashed, old))
        return out

    def _back(self, side: str, x: np.ndarray, keep: list, d_out: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        rec = self.weights[side + "rec"]
        d_in, d_rec = np.zeros_like(self.weights[side + "in"]), np.zeros_like(rec)
        d_state, d_cell = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in range(x.shape[1] - 1, -1, -1):
            i, f, o, g, before, squashed, old = keep[t]
            d_state = d_state + d_out[t]
            d_cell = d_cell + d_state * o * (1 - squashed**2)
            dz = np.hstack((d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_state * squashed * o * (1 - o), d_cell * i * (1 - g**2)))
            np.add.at(d_in, x[:, t], dz)
            d_rec += old.T @ dz
            d_state, d_cell = dz @ rec.T, d_cell * f
        grads[side + "in"], grads[side + "rec"] = d_in, d_rec

    def _emissions(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        left = self._run("l", x, keep and keep[0])
        right = self._run("r", x[:, ::-1], keep and keep[1])[::-1]
        states = np.concatenate((left, right), axis=2)
        return states, states @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of ``tags`` and its gradient, by forward and backward sums."""
        keep: tuple[list, list] = ([], [])
        states, scores = self._emissions(x, keep)
        moves, (length, n, k) = self.weights["moves"], scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        gold, rows = tags.T, np.arange(n)
        d_scores = np.exp(ahead + behind - total[:, None])
        reached = scores[np.arange(length)[:, None], rows, gold].sum() + moves[gold[:-1], gold[1:]].sum()
        d_scores[np.arange(length)[:, None], rows, gold] -= 1
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        d_scores /= n
        grads = {"moves": pairs / n, "bias": d_scores.sum((0, 1)), "out": np.einsum("tnh,tnk->hk", states, d_scores)}
        d_states = d_scores @ self.weights["out"].T
        self._back("l", x, keep[0], d_states[:, :, :self.hidden], grads)
        self._back("r", x[:, ::-1], keep[1], d_states[::-1, :, self.hidden:], grads)
        return float((total.sum() - reached) / n), grads

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 2) -> float:
        """Adam over random batches of windows; returns the last loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = rng.integers(0, len(x), batch)
            loss, grads = self.gradients(x[own], tags[own])
            size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5 / max(size, 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                pace = rate * (1 - step / (steps + 1))
                self.weights[k] -= (pace * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return loss

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        _, scores = self._emissions(x)
        best, came = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["moves"]
            came[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        out = np.empty(x.shape, np.int8)
        out[:, -1] = best.argmax(1)
        for t in range(len(scores) - 1, 0, -1):
            out[:, t - 1] = came[t][np.arange(len(x)), out[:, t]]
        return out
