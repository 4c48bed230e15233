"""A small bidirectional gated recurrent network over bytes, trained with numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class _Direction:
    """One reading direction: `table` holds each byte's input to the three gates, `state` the recurrent weights."""

    def __init__(self, width: int, rng: np.random.Generator):
        self.width = width
        self.table = rng.normal(0, 0.3, (256, 3 * width)).astype(np.float32)
        self.state = rng.normal(0, width**-0.5, (width, 3 * width)).astype(np.float32)

    def run(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden state after every byte; with `keep`, also what the gradient needs."""
        w, h = self.width, np.zeros((len(text), self.width), dtype=np.float32)
        out, trace = np.empty((text.shape[1], len(text), w), dtype=np.float32), []
        for t in range(text.shape[1]):
            given, held = self.table[text[:, t]], h @ self.state
            gates = _sigmoid(given[:, : 2 * w] + held[:, : 2 * w])
            update, reset = gates[:, :w], gates[:, w:]
            new = np.tanh(given[:, 2 * w :] + reset * held[:, 2 * w :])
            if keep:
                trace.append((h, update, reset, new, held[:, 2 * w :]))
            h = new + update * (h - new)
            out[t] = h
        return out, trace

    def gradients(self, text: np.ndarray, trace: list, outer: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through time; `outer` is the loss gradient of every hidden state."""
        d_table, d_state = np.zeros_like(self.table), np.zeros_like(self.state)
        carried = np.zeros_like(outer[0])
        for t in range(len(trace) - 1, -1, -1):
            before, update, reset, new, held = trace[t]
            d = outer[t] + carried
            d_new = d * (1 - update) * (1 - new * new)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * held * reset * (1 - reset)
            into_state = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
            np.add.at(d_table, text[:, t], np.concatenate((d_update, d_reset, d_new), axis=1))
            d_state += before.T @ into_state
            carried = d * update + into_state @ self.state.T
        return [d_table, d_state]


class Network:
    """Labels every byte of a word, from the bytes before and after it."""

    def __init__(self, classes: int, width: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.forward, self.backward = _Direction(width, rng), _Direction(width, rng)
        self.out = rng.normal(0, 0.3, (2 * width, classes)).astype(np.float32)
        self.bias = np.zeros(classes, dtype=np.float32)

    def weights(self) -> list[np.ndarray]:
        return [
            self.forward.table, self.forward.state, self.backward.table, self.backward.state, self.out, self.bias
        ]

    def _states(self, text: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list, list]:
        ahead, first = self.forward.run(text, keep)
        back, second = self.backward.run(text[:, ::-1], keep)
        return np.concatenate((ahead, back[::-1]), axis=2), first, second

    def probabilities(self, text: np.ndarray) -> np.ndarray:
        """Class probabilities at every position: positions x words x classes. All words have the same length."""
        scores = self._states(text)[0] @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, text: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy over all positions."""
        states, first, second = self._states(text, keep=True)
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(len(text)), labels] -= 1
        error /= text.size
        outer, w = error @ self.out.T, self.forward.width
        return [
            *self.forward.gradients(text, first, outer[:, :, :w]),
            *self.backward.gradients(text[:, ::-1], second, outer[::-1, :, w:]),
            np.einsum("twh,twc->hc", states, error),
            error.sum(axis=(0, 1)),
        ]


def train(
    words: list[bytes], labels: np.ndarray, weights: np.ndarray, classes: int, steps: int = 800, batch: int = 512
) -> Network:
    """Fit a network to labelled words with Adam. Every class gets the same share of each batch's weight.

    Each batch holds words of one length, drawn by weight, so no padding is needed.
    """
    rng, network = np.random.default_rng(11), Network(classes)
    lengths = np.array([len(w) for w in words])
    chance = weights / np.bincount(labels, weights=weights, minlength=classes)[labels]
    groups = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        text = np.frombuffer(b"".join(words[i] for i in at), dtype=np.uint8).reshape(len(at), length)
        groups.append((text, labels[at], np.cumsum(chance[at])))
    share = np.array([total[-1] * text.shape[1] for text, _, total in groups])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    for step in range(1, steps + 1):
        text, label, total = groups[rng.choice(len(groups), p=share / share.sum())]
        at = np.minimum(np.searchsorted(total, rng.random(batch) * total[-1]), len(text) - 1)
        rate = 0.02 * (1 - step / (steps + 1))
        for w, g, (mean, square) in zip(network.weights(), network.gradients(text[at], label[at]), moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return network
