"""Gradient-boosted trees for two classes, on a table that fits one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees of equal depth. ``columns`` and ``limits`` hold each tree's inner nodes by level;
    a row goes right where its value exceeds the limit. ``leaves`` are added up as log-odds."""

    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves):
            node = np.zeros(len(rows), int)
            while len(rows) and node[0] < len(columns):
                node = 2 * node + 1 + (rows[every, columns[node]] > limits[node])
            total += leaves[node - len(columns)] if len(rows) else 0
        return total


def boost(rows: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Fit to ``y`` (0 or 1): every tree splits where the second-order gain of the log-loss is largest."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in rows.T]
    binned = np.column_stack([np.searchsorted(c, r, "left") for c, r in zip(cuts, rows.T)])
    width, inner = rows.shape[1], 2**depth - 1
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), base)
    flat = binned + np.arange(width) * BINS
    grown = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = chance - y, chance * (1 - chance)
        node, columns, limits = np.zeros(len(y), int), np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * width * BINS + flat).ravel()
            g, h = (np.bincount(slot, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, b in enumerate(best):
                column, cut = divmod(int(b), BINS)
                if gain[k, column, cut] > 1e-6 and cut < len(cuts[column]):
                    columns[first + k], limits[first + k] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(y)), columns[node]] > limits[node])
        leaf = node - inner
        leaves = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        score += leaves[leaf]
        grown.append((columns, limits, leaves))
    return BoostedTrees(*(np.array(part) for part in zip(*grown)), base)
