"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

Each feature is cut into bins, and the model is one lookup table per feature
plus one two-way table per chosen pair of features.  Training visits the
features in turn, again and again: each visit fits a small tree to the current
errors and adds a fraction of it to that feature's table.  Pairs join the cycle
where they explain what the single features leave.  A score is a sum of table entries
turned into a probability, so every decision can be read off the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

PENALTY = 1.0


def _tree(gradient: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """Per-bin values of a tree with up to three leaves that lowers the loss most."""
    values = np.zeros(len(gradient))
    leaves = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None)
        for leaf in leaves:
            g, w = np.cumsum(gradient[slice(*leaf)]), np.cumsum(weight[slice(*leaf)])
            if len(g) < 2:
                continue
            left, right = w[:-1], w[-1] - w[:-1]
            gain = g[:-1] ** 2 / (left + PENALTY) + (g[-1] - g[:-1]) ** 2 / (right + PENALTY) - g[-1] ** 2 / (w[-1] + PENALTY)
            gain[(left < least) | (right < least)] = 0
            cut = int(gain.argmax())
            if gain[cut] > best[0]:
                best = (gain[cut], (leaf, leaf[0] + cut + 1))
        if best[1] is None:
            break
        (start, stop), cut = best[1]
        leaves.remove((start, stop))
        leaves += [(start, cut), (cut, stop)]
    for leaf in leaves:
        values[slice(*leaf)] = -gradient[slice(*leaf)].sum() / (weight[slice(*leaf)].sum() + PENALTY)
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each of two features once."""
    g, w = (np.cumsum(np.cumsum(x, 0), 1) for x in (gradient, weight))

    def corners(c: np.ndarray) -> np.ndarray:
        low, left, top = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([low, left - low, top - low, c[-1, -1] - left - top + low])

    gs, ws = corners(g), corners(w)
    gain = (gs ** 2 / (ws + PENALTY)).sum(0) - g[-1, -1] ** 2 / (w[-1, -1] + PENALTY)
    gain[(ws < least).any(0)] = 0
    row, column = np.unravel_index(int(gain.argmax()), gain.shape)
    leaf = -gs[:, row, column] / (ws[:, row, column] + PENALTY)
    values = np.empty_like(gradient)
    values[:row + 1, :column + 1], values[:row + 1, column + 1:] = leaf[0], leaf[1]
    values[row + 1:, :column + 1], values[row + 1:, column + 1:] = leaf[2], leaf[3]
    return float(gain[row, column]), values * (gain[row, column] > 0)


@dataclass
class AdditiveModel:
    """Tables learned from numeric features and 0/1 labels."""

    n_bins: int = 32
    n_pair_bins: int = 8
    n_pairs: int = 6
    rounds: int = 120
    rate: float = 0.15
    least_weight: float = 0.5
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learn the tables; without rows the model stays empty and scores one half."""
        rows, n_features = features.shape
        if not rows:
            return self
        self.intercept = float(np.log((labels.sum() + 1) / (rows - labels.sum() + 1)))
        self.edges = [np.unique(np.quantile(x, np.linspace(0, 1, self.n_bins + 1)[1:-1])) for x in features.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        bins = self._bins(features)
        coarse = [b * self.n_pair_bins // len(t) for b, t in zip(bins, self.tables)]
        margin = np.full(rows, self.intercept)
        for turn in range(self.rounds):
            if turn == self.rounds // 4:
                self._choose_pairs(coarse, margin, labels)
            for b, table in zip(bins, self.tables):
                step = self.rate * _tree(*self._errors(margin, labels, b, len(table)), self.least_weight)
                table += step
                margin += step[b]
            for (a, b), table in self.pairs.items():
                step = self.rate * self._pair_step(coarse[a], coarse[b], margin, labels)[1]
                table += step
                margin += step[coarse[a], coarse[b]]
        return self

    def _choose_pairs(self, coarse: list[np.ndarray], margin: np.ndarray, labels: np.ndarray) -> None:
        """Keep the pairs of features that explain most of what the single features have left so far."""
        gains = {(a, b): self._pair_step(coarse[a], coarse[b], margin, labels)[0]
                 for a in range(len(coarse)) for b in range(a)}
        chosen = sorted(gains, key=gains.get, reverse=True)[:self.n_pairs]
        self.pairs = {pair: np.zeros((self.n_pair_bins, self.n_pair_bins)) for pair in chosen if gains[pair] > 0}

    def _pair_step(self, a: np.ndarray, b: np.ndarray, margin: np.ndarray,
                   labels: np.ndarray) -> tuple[float, np.ndarray]:
        n = self.n_pair_bins
        errors = self._errors(margin, labels, a * n + b, n * n)
        return _quadrants(*(x.reshape(n, n) for x in errors), self.least_weight)

    @staticmethod
    def _errors(margin: np.ndarray, labels: np.ndarray, bins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Summed gradient and curvature of the logistic loss in each bin."""
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(bins, p - labels, n), np.bincount(bins, p * (1 - p), n)

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x, side="right") for e, x in zip(self.edges, features.T)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        margin = np.full(len(features), self.intercept)
        if self.tables:
            bins = self._bins(features)
            for b, table in zip(bins, self.tables):
                margin += table[b]
            for (a, b), table in self.pairs.items():
                margin += table[bins[a] * self.n_pair_bins // len(self.tables[a]), bins[b] * self.n_pair_bins // len(self.tables[b])]
        return 1 / (1 + np.exp(-margin))
