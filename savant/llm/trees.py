"""Gradient-boosted trees for binary labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from savant.llm.common import sigmoid

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of fixed depth on binned features; each level splits all of its nodes."""

    depth: int = 4
    rounds: int = 60
    rate: float = 0.2
    l2: float = 1.0
    edges: list[np.ndarray] = field(default_factory=list)
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        bins = self._binned(x)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = sigmoid(score)
            score += self._grow(bins, p - y, p * (1 - p) + 1e-9)
        return self

    def _grow(self, bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        n, width = bins.shape
        node, features, cuts = np.zeros(n, np.int64), [], []
        for level in range(self.depth):
            size = 2**level
            place = (node[:, None] * BINS + bins + np.arange(width) * size * BINS).ravel()
            g, h = (np.bincount(place, np.repeat(v, width), width * size * BINS).reshape(width, size, BINS).cumsum(axis=2) for v in (gradient, hessian))
            rest_g, rest_h = g[..., -1:] - g, h[..., -1:] - h
            gains = np.where((h > 0.5) & (rest_h > 0.5), g**2 / (h + self.l2) + rest_g**2 / (rest_h + self.l2), 0)
            best = gains.transpose(1, 0, 2).reshape(size, -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            features.append(feature)
            cuts.append(cut)
            node = 2 * node + (bins[np.arange(n), feature[node]] > cut[node])
        size = 2**self.depth
        leaf = -self.rate * np.bincount(node, gradient, size) / (np.bincount(node, hessian, size) + self.l2)
        self.features.append(np.concatenate(features))
        self.cuts.append(np.concatenate(cuts))
        self.leaves.append(leaf)
        return leaf[node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins, rows = self._binned(x), np.arange(len(x))
        score = np.full(len(x), self.base)
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = node + 2**level - 1
                node = 2 * node + (bins[rows, features[at]] > cuts[at])
            score += leaves[node]
        return sigmoid(score)
