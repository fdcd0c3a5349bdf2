"""A gated recurrent language model in numpy with a class-factored output.

Tokens are ``CLASSES * MEMBERS`` frequent words and, for all others, ``FORMS`` forms of words. The
output first chooses a class, one for each group of ``MEMBERS`` words and one for each form, and then
a word of the group. The state is carried from window to window, so a document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

STATE, CLASSES, MEMBERS, FORMS = 24, 32, 32, 64
WORDS = CLASSES * MEMBERS
#: Tokens between two updates in training, and between two bulk outputs in scoring.
WINDOW = 16


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of each row, up to a factor of the row, and their sums."""
    with np.errstate(over="ignore"):
        values = np.exp(logits)
    sums = values.sum(1)
    if not (np.isfinite(sums) & (sums > 0)).all():  # logits too large or too small as they are
        values = np.exp(logits - logits.max(1, keepdims=True))
        sums = values.sum(1)
    return values, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedModel:
    """Weights by name: ``inputs`` (each token's part of the gates), ``state``, ``classes``, ``members``."""

    def __init__(self, words: int = WORDS, seed: int = 1):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {"inputs": normal(WORDS + FORMS, 3 * STATE), "state": normal(STATE, 3 * STATE),
                        "classes": normal(STATE + 1, CLASSES + FORMS), "members": normal(CLASSES, STATE + 1, MEMBERS)}
        self.weights["members"][:, STATE].ravel()[words:] = -30  # places without a word

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one token in each row, and what training needs of the step."""
        x, h = self.weights["inputs"][tokens], state @ self.weights["state"]
        gates = _sigmoid(x[:, :2 * STATE] + h[:, :2 * STATE])
        reset, keep = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE:] + reset * h[:, 2 * STATE:])
        return new + keep * (state - new), (tokens, state, reset, keep, new, h[:, 2 * STATE:])

    def output(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None):
        """Natural log probability of each target after each state. With ``slopes``, add the gradients
        of their negative sum to it and return the states' gradient instead."""
        padded = np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)
        group = np.where(targets < WORDS, targets // MEMBERS, targets - WORDS + CLASSES)
        chance, sums = _exponentials(padded @ self.weights["classes"])
        rows = np.arange(len(targets))
        found = np.log(chance[rows, group] / sums + 1e-30)
        if slopes is not None:
            chance /= sums[:, None]
            chance[rows, group] -= 1
            slopes["classes"] += padded.T @ chance
            back = chance @ self.weights["classes"].T
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            some = order[cuts[k]:cuts[k + 1]]
            if len(some):
                own = padded[some]
                inner, sums = _exponentials(own @ self.weights["members"][k])
                member = targets[some] % MEMBERS
                found[some] += np.log(inner[np.arange(len(some)), member] / sums + 1e-30)
                if slopes is not None:
                    inner /= sums[:, None]
                    inner[np.arange(len(some)), member] -= 1
                    slopes["members"][k] += own.T @ inner
                    back[some] += inner @ self.weights["members"][k].T
        return found if slopes is None else back[:, :STATE]

    def train(self, chunks: Iterable[np.ndarray], end: int, rate: float = 0.01, streams: int = 128) -> int:
        """Fit to chunks of texts (tokens, each text closed with ``end``) by backpropagation through ``WINDOW`` steps.

        A chunk is laid out in at most ``streams`` parallel streams, the last filled up from the chunk's start; the state is
        carried between windows and cleared where a text begins. Returns the number of tokens learnt from.
        """
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        count = read = 0
        for tokens in chunks:
            read += len(tokens)
            width = max(1, min(streams, len(tokens) // (100 * WINDOW)))  # few texts: more updates
            filled = np.resize(tokens, width * -(-len(tokens) // width))
            inputs, targets = (x.reshape(width, -1).T for x in (np.append(end, filled[:-1]), filled))
            state = np.zeros((width, STATE), np.float32)
            for first in range(0, len(inputs), WINDOW):
                x, y = inputs[first:first + WINDOW], targets[first:first + WINDOW]
                states, steps = [], []
                for row in x:
                    state, step = self.step(row, state * (row != end)[:, None])
                    states.append(state)
                    steps.append(step)
                slopes = {name: np.zeros_like(w) for name, w in self.weights.items()}
                back = self.output(np.concatenate(states), y.ravel(), slopes).reshape(len(x), width, STATE)
                self._through_time(steps, back, end, slopes)
                count += 1
                for name, slope in slopes.items():
                    slope /= y.size
                    first_moment, second = moments[name]
                    first_moment += 0.1 * (slope - first_moment)
                    second += 0.01 * (slope * slope - second)
                    pace = rate * np.sqrt(1 - 0.99**count) / (1 - 0.9**count)
                    self.weights[name] -= (pace * first_moment / (np.sqrt(second) + 1e-6)).astype(np.float32)
        return read

    def _through_time(self, steps: list[tuple], back: np.ndarray, end: int, slopes: dict) -> None:
        later, read, gates, states, inner = np.zeros_like(back[0]), [], [], [], []
        for (tokens, before, reset, keep, new, h_new), slope in zip(reversed(steps), back[::-1]):
            slope = slope + later
            d_new = slope * (1 - keep) * (1 - new * new)
            d_keep = slope * (before - new) * keep * (1 - keep)
            d_reset = d_new * h_new * reset * (1 - reset)
            read.append(tokens)
            gates.append(np.concatenate([d_reset, d_keep, d_new], axis=1))
            d_h = np.concatenate([d_reset, d_keep, d_new * reset], axis=1)
            states.append(before)
            inner.append(d_h)
            later = (slope * keep + d_h @ self.weights["state"].T) * (tokens != end)[:, None]
        slopes["state"] += np.concatenate(states).T @ np.concatenate(inner)
        read = np.concatenate(read)
        order = np.argsort(read, kind="stable")
        distinct, first = np.unique(read[order], return_index=True)
        slopes["inputs"][distinct] = np.add.reduceat(np.concatenate(gates)[order], first)

    def packed(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, values: np.ndarray) -> None:
        """Take over weights from an array as ``packed`` returns it."""
        cuts = np.cumsum([w.size for w in self.weights.values()])[:-1]
        self.weights = {name: part.reshape(w.shape).astype(np.float32)
                        for (name, w), part in zip(self.weights.items(), np.split(values, cuts))}

    def score(self, tokens: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of each text ``tokens[offsets[i]:offsets[i + 1]]``, closing ``end`` included."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        found, state, previous = np.zeros(len(order)), np.zeros((len(order), STATE), np.float32), np.full(len(order), end)
        for first in range(0, int(lengths.max(initial=0)), WINDOW):
            states, targets, rows = [], [], []
            for t in range(first, min(first + WINDOW, int(lengths[0]))):
                n = int(np.searchsorted(-lengths, -t))  # texts longer than t
                state, _ = self.step(previous[:n], state[:n])
                previous = tokens[starts[:n] + t]
                states.append(state)
                targets.append(previous)
                rows.append(np.arange(n))
            states, targets, rows = np.concatenate(states), np.concatenate(targets), np.concatenate(rows)
            for k in range(0, len(rows), 16384):
                part = slice(k, k + 16384)
                found += np.bincount(rows[part], self.output(states[part], targets[part]), minlength=len(found))
        out = np.empty(len(order))
        out[order] = found
        return out
