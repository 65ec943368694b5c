"""Gradient-boosted trees for yes-or-no questions on small feature tables."""

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth, stored as arrays and summed up as log-odds."""

    depth: int = 4
    rate: float = 0.3
    features: list[np.ndarray] = field(default_factory=list)
    limits: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        everyone = np.arange(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[everyone, features[node]] > limits[node])
            total += values[node - (2**self.depth - 1)]
        return total

    def fit(self, rows: np.ndarray, labels: np.ndarray, trees: int = 40, bins: int = 32, ridge: float = 1.0) -> "BoostedTrees":
        """Each tree follows the gradient of the logistic loss; splits are searched over quantile bins."""
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], 1)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-self.log_odds(rows)))
            self._grow(binned, edges, labels - chance, chance * (1 - chance), bins, ridge)
        return self

    def _grow(self, binned, edges, slope, bend, bins, ridge) -> None:
        inner = 2**self.depth - 1
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            chosen = np.full((width, 2), -1)
            for f in range(binned.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins)
                left_g, left_h, all_g, all_h = g.cumsum(1), h.cumsum(1), g.sum(1)[:, None], h.sum(1)[:, None]
                gain = left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(edges[f])]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    better = gain[np.arange(width), at] > best
                    best[better] = gain[np.arange(width), at][better]
                    chosen[better] = np.stack([np.full(width, f), at], 1)[better]
            for k, (f, at) in enumerate(chosen.tolist()):
                if f >= 0:
                    features[first + k], limits[first + k] = f, edges[f][at]
            at_bin = np.where(chosen[node - first, 0] >= 0, chosen[node - first, 1], bins)
            node = 2 * node + 1 + (binned[np.arange(len(binned)), features[node]] > at_bin)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, 2**self.depth), np.bincount(leaf, bend, 2**self.depth)
        self.features.append(features)
        self.limits.append(limits)
        self.values.append(self.rate * g / (h + ridge))
