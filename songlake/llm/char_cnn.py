"""A small convolutional network over characters, in numpy.

Characters are described by fixed traits; the network learns filters over
runs of neighbouring characters, pools each filter's response over the whole
window (its maximum and mean) and adds these up to a score.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5  # characters a filter sees


def _traits() -> np.ndarray:
    """Traits of the first 128 code points; row 128 serves all others, row 129
    the padding."""
    table = np.zeros((130, 16), np.float32)
    for c in range(128):
        char = chr(c)
        kinds = (char.islower(), char.isupper(), char.isdigit(), char in "0123456789abcdef", char in "aeiou", char in "+/_-.", char in "=:", char in "\"'`", char.isspace())
        table[c, : len(kinds)] = kinds
        table[c, 9:14] = [(c >> b) & 1 for b in range(5)]
    table[128, 0] = table[128, 14] = 1
    return table


TRAITS = _traits()


class CharCnn:
    """Scores fixed-length windows of character codes (0 to 129)."""

    def __init__(self, filters: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        # The last trait tells the candidate from its surroundings.
        self.w = rng.normal(0, 0.15, (WIDTH * TRAITS.shape[1], filters)).astype(np.float32)
        self.b = np.zeros(filters, np.float32)
        self.v = rng.normal(0, 0.15, 2 * filters).astype(np.float32)
        self.c = np.zeros(1, np.float32)
        self.slope, self.offset = 1.0, 0.0

    def _forward(self, codes: np.ndarray, inside: np.ndarray):
        x = TRAITS[codes]
        x[:, :, 15] = inside
        n, length, traits = x.shape
        runs = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).transpose(0, 1, 3, 2).reshape(-1, WIDTH * traits)
        hidden = np.maximum(runs @ self.w + self.b, 0).reshape(n, length - WIDTH + 1, -1)
        pooled = np.concatenate([hidden.max(axis=1), hidden.mean(axis=1)], axis=1)
        return runs, hidden, pooled, pooled @ self.v + self.c[0]

    def fit(self, codes: np.ndarray, inside: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Train by Adam on the log loss, both classes with equal weight."""
        rng = np.random.default_rng(1)
        weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6))
        params = [self.w, self.b, self.v, self.c]
        first, second, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(y), batch):
                k = order[i : i + batch]
                runs, hidden, pooled, logit = self._forward(codes[k], inside[k])
                error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[k]) * weight[k] / len(k)).astype(np.float32)
                filters = hidden.shape[2]
                back = np.repeat((error[:, None] * self.v[filters:] / hidden.shape[1])[:, None, :], hidden.shape[1], axis=1)
                rows, columns = np.indices((len(k), filters))
                back[rows, hidden.argmax(axis=1), columns] += error[:, None] * self.v[:filters]
                back = (back * (hidden > 0)).reshape(-1, filters)
                grads = [runs.T @ back, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]
                t += 1
                for p, g, m, s in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)

    def logits(self, codes: np.ndarray, inside: np.ndarray, batch: int = 512) -> np.ndarray:
        parts = [self._forward(codes[i : i + batch], inside[i : i + batch])[3] for i in range(0, len(codes), batch)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def calibrate(self, codes: np.ndarray, inside: np.ndarray, y: np.ndarray) -> None:
        """Fit slope and offset that turn scores into probabilities."""
        z = self.logits(codes, inside).astype(float)
        # Softened targets keep the fit finite where the classes do not overlap.
        target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        x, w = np.column_stack([z, np.ones(len(z))]), np.array([1.0, 0.0])

        def loss(w: np.ndarray) -> float:
            return float((np.logaddexp(0, x @ w) - target * (x @ w)).sum() + 5e-5 * w @ w)

        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (p - target) + 1e-4 * w)
            # A full step can overshoot far enough to turn the slope around.
            while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
                step /= 2
            w -= step
        self.slope, self.offset = float(w[0]), float(w[1])

    def probabilities(self, codes: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(codes, inside) * self.slope + self.offset, -30, 30)))
