"""A character tagger for short windows of text: bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WIDTH = 72  # characters of a window
EMBEDDING = 12
HIDDEN = 20

# Letters count without their case, and all digits alike; 0 is padding.
_CODES = np.full(129, 1, np.int64)
_CODES[32:127] = np.arange(32, 127) - 30
_CODES[65:91] = _CODES[97:123]
_CODES[48:58] = _CODES[48]
_CODES[128] = 97
N_CODES = 98


def character_codes(windows: Sequence[str]) -> np.ndarray:
    """Windows as rows of codes, padded to ``WIDTH``."""
    rows = np.zeros((len(windows), WIDTH), np.int64)
    for row, window in zip(rows, windows):
        points = np.frombuffer(window[:WIDTH].encode("utf-32-le", "replace"), "<u4")
        row[: len(points)] = _CODES[np.minimum(points, 128)]
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Tags each character. Tag 0 is outside; span kind k begins with 2k + 1 and goes on with 2k + 2."""

    def __init__(self, n_kinds: int, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.n_tags = n_tags = 2 * n_kinds + 1
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        # The first axis of "into", "again" and "bias" is the direction of reading.
        self.weights = {
            "letters": draw(N_CODES, EMBEDDING) * 3,
            "into": draw(2, EMBEDDING, 4 * HIDDEN),
            "again": draw(2, HIDDEN, 4 * HIDDEN),
            "bias": np.zeros((2, 1, 4 * HIDDEN), np.float32),
            "out": draw(2 * HIDDEN, n_tags),
            "out_bias": np.zeros(n_tags, np.float32),
            "moves": np.zeros((n_tags, n_tags), np.float32),
        }
        self.weights["bias"][..., HIDDEN : 2 * HIDDEN] = 1  # remember at first
        # A span can only go on from its own begin or middle.
        self.barred = np.zeros((n_tags, n_tags), np.float32)
        for inside in range(2, n_tags, 2):
            self.barred[:, inside] = -1e4
            self.barred[[inside - 1, inside], inside] = 0

    def _read(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states as (place, window, both directions); ``keep`` gains what training needs."""
        w = self.weights
        inputs = w["letters"] @ w["into"] + w["bias"]
        both = np.stack([codes.T, codes.T[::-1]], axis=1)
        cell = hidden = np.zeros((2, len(codes), HIDDEN), np.float32)
        states = np.empty((WIDTH, 2, len(codes), HIDDEN), np.float32)
        for t in range(WIDTH):
            gates = hidden @ w["again"]
            gates[0] += inputs[0][both[t, 0]]
            gates[1] += inputs[1][both[t, 1]]
            squashed = _sigmoid(gates[..., : 3 * HIDDEN])
            take, hold, show = np.split(squashed, 3, axis=-1)
            fresh = np.tanh(gates[..., 3 * HIDDEN :])
            before, cell = cell, hold * cell + take * fresh
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((take, hold, show, fresh, before, bent, hidden))
            hidden = states[t] = show * bent
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)

    def _scores(self, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["out"] + self.weights["out_bias"]

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of each window (Viterbi)."""
        scores, moves = self._scores(self._read(codes)), self.weights["moves"] + self.barred
        best = scores[0] + self.barred[0]
        back = np.empty((WIDTH, len(codes), self.n_tags), np.int8)
        for t in range(1, WIDTH):
            ways = best[:, :, None] + moves
            back[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        path = np.empty((WIDTH, len(codes)), np.int64)
        path[-1] = best.argmax(axis=1)
        for t in range(WIDTH - 1, 0, -1):
            path[t - 1] = back[t, np.arange(len(codes)), path[t]]
        return path.T

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        w, n = self.weights, len(codes)
        kept: list = []
        states = self._read(codes, kept)
        scores, moves = self._scores(states), w["moves"] + self.barred
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + self.barred[0]
        for t in range(1, WIDTH):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
            behind[-t - 1] = _log_sum(moves + (behind[-t] + scores[-t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (behind[1:] + scores[1:])[:, :, None, :] - total[:, None, None])
        d_moves = pairs.sum(axis=(0, 1))
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
        d_scores[np.arange(WIDTH)[:, None], np.arange(n), tags.T] -= 1
        grads = {
            "moves": d_moves,
            "out": np.einsum("tnh,tnk->hk", states, d_scores, optimize=True),
            "out_bias": d_scores.sum(axis=(0, 1)),
            "again": np.zeros_like(w["again"]),
        }
        d_states = d_scores @ w["out"].T
        d_both = np.stack([d_states[..., :HIDDEN], d_states[::-1, :, HIDDEN:]], axis=1)
        d_inputs = np.zeros((2, N_CODES, 4 * HIDDEN), np.float32)
        both = np.stack([codes.T, codes.T[::-1]], axis=1)
        back = w["again"].transpose(0, 2, 1)
        d_hidden = d_cell = np.zeros((2, n, HIDDEN), np.float32)
        d_gates = np.empty((WIDTH, 2, n, 4 * HIDDEN), np.float32)
        for t in range(WIDTH - 1, -1, -1):
            take, hold, show, fresh, before, bent, hidden = kept[t]
            d_hidden = d_hidden + d_both[t]
            d_cell = d_cell + d_hidden * show * (1 - bent * bent)
            d_gates[t] = np.concatenate(
                [
                    d_cell * fresh * take * (1 - take),
                    d_cell * before * hold * (1 - hold),
                    d_hidden * bent * show * (1 - show),
                    d_cell * take * (1 - fresh * fresh),
                ],
                axis=-1,
            )
            grads["again"] += hidden.transpose(0, 2, 1) @ d_gates[t]
            d_hidden, d_cell = d_gates[t] @ back, d_cell * hold
        for way in range(2):
            one_hot = np.eye(N_CODES, dtype=np.float32)[both[:, way].ravel()]
            d_inputs[way] = one_hot.T @ d_gates[:, way].reshape(-1, 4 * HIDDEN)
        grads["bias"] = d_inputs.sum(axis=1, keepdims=True)
        grads["into"] = w["letters"].T @ d_inputs
        grads["letters"] = (d_inputs @ w["into"].transpose(0, 2, 1)).sum(axis=0)
        return {name: g / n for name, g in grads.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48, rate: float = 0.015, seed: int = 7) -> SpanTagger:
        """Train by Adam on random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            own = rng.integers(0, len(codes), batch)
            grads = self._gradients(codes[own], tags[own])
            shrink = min(1.0, 5 / (1e-9 + float(np.sqrt(sum((g * g).sum() for g in grads.values())))))
            for name, g in grads.items():
                first[name] = 0.9 * first[name] + 0.1 * shrink * g
                second[name] = 0.99 * second[name] + 0.01 * (shrink * g) ** 2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
                self.weights[name] = (self.weights[name] - rate * (1 - (step - 1) / steps) * move).astype(np.float32)
        return self


def spans_of(tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of one window's tags as (kind, start, end)."""
    spans = []
    for at in np.flatnonzero(tags % 2 == 1).tolist():
        end = at + 1
        while end < len(tags) and tags[end] == tags[at] + 1:
            end += 1
        spans.append((int(tags[at]) // 2, at, end))
    return spans
