"""A generalised additive model with pairwise interactions, learnt by cyclic boosting.

Every feature is cut into bins. Boosting goes round the features, each time adding a shallow tree over one feature
to that feature's lookup table; then it goes round the few pairs of features that explain most of what is
left, with trees that split both. The result is a sum of table look-ups, so a score can be read off and explained.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    bins: int = 64
    rounds: int = 150
    pair_bins: int = 12
    pairs: int = 6
    pair_rounds: int = 60
    rate: float = 0.1
    smallest_leaf: float = 5.0
    cuts: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Learns from a matrix of features (rows by features) and labels 0 or 1.

        Without rows every score is 0.5; with one class only, scores stay near that class.
        """
        rows, labels = np.asarray(rows, float), np.asarray(labels, float)
        self.cuts = [quantile_cuts(column, self.bins) for column in rows.T]
        self.pair_cuts = [quantile_cuts(column, self.pair_bins) for column in rows.T]
        self.tables = [np.zeros(len(cuts) + 1) for cuts in self.cuts]
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        self.base = float(np.log(share / (1 - share)))
        if not len(rows):
            return self
        place = [np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, rows.T)]
        total = np.full(len(rows), self.base)
        for _ in range(self.rounds):
            for table, at in zip(self.tables, place):
                step = self.rate * tree(*self.sums(labels, total, at, len(table)), self.smallest_leaf, depth=2)
                table += step
                total += step[at]
        coarse = [np.searchsorted(cuts, column, "right") for cuts, column in zip(self.pair_cuts, rows.T)]
        shapes = {(i, j): (len(self.pair_cuts[i]) + 1, len(self.pair_cuts[j]) + 1)
                  for i, j in combinations(range(rows.shape[1]), 2)}

        def grown(pair: tuple[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
            (i, j), shape = pair, shapes[pair]
            at = coarse[i] * shape[1] + coarse[j]
            slope, weight = (s.reshape(shape) for s in self.sums(labels, total, at, shape[0] * shape[1]))
            gain, step = crossed_tree(slope, weight, self.smallest_leaf)
            return gain, step, at

        chosen = sorted(shapes, key=lambda pair: -grown(pair)[0])[:self.pairs]
        self.pair_tables = {pair: np.zeros(shapes[pair]) for pair in chosen}
        for _ in range(self.pair_rounds):
            for pair, table in self.pair_tables.items():
                _, step, at = grown(pair)
                table += self.rate * step
                total += self.rate * step.ravel()[at]
        return self

    @staticmethod
    def sums(labels: np.ndarray, total: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Slope and curvature of the log-likelihood, summed by bin."""
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row, by adding one table entry per feature and pair."""
        rows = np.asarray(rows, float)
        total = np.full(len(rows), self.base)
        for cuts, table, column in zip(self.cuts, self.tables, rows.T):
            total += table[np.searchsorted(cuts, column, "right")]
        for (i, j), table in self.pair_tables.items():
            total += table[np.searchsorted(self.pair_cuts[i], rows[:, i], "right"),
                           np.searchsorted(self.pair_cuts[j], rows[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def quantile_cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.empty(0)


def tree(slope: np.ndarray, weight: np.ndarray, smallest: float, depth: int) -> np.ndarray:
    """The step for each bin from a tree of ``depth`` splits over bins in order."""
    slopes, weights = np.cumsum(slope), np.cumsum(weight)
    left, right = weights[:-1], weights[-1] - weights[:-1]
    gain = slopes[:-1] ** 2 / (left + 1) + (slopes[-1] - slopes[:-1]) ** 2 / (right + 1)
    gain[(left < smallest) | (right < smallest)] = -1
    if depth == 0 or not len(gain) or gain.max() <= slopes[-1] ** 2 / (weights[-1] + 1):
        return np.full(len(slope), slopes[-1] / (weights[-1] + 1))
    cut = int(gain.argmax()) + 1
    return np.concatenate([tree(slope[:cut], weight[:cut], smallest, depth - 1),
                           tree(slope[cut:], weight[cut:], smallest, depth - 1)])


def crossed_tree(slope: np.ndarray, weight: np.ndarray, smallest: float) -> tuple[float, np.ndarray]:
    """The best single cut of each of two features at once: its gain, and the step for each pair of bins."""
    def quarters(sums: np.ndarray) -> np.ndarray:
        corner = sums.cumsum(0).cumsum(1)
        low, across, down, whole = corner[:-1, :-1], corner[:-1, -1:], corner[-1:, :-1], corner[-1, -1]
        return np.stack([low, across - low, down - low, whole - across - down + low])
    slopes, weights = quarters(slope), quarters(weight)
    if not slopes.size:
        return 0.0, np.zeros_like(slope)
    gain = (slopes ** 2 / (weights + 1)).sum(0)
    gain[(weights < smallest / 2).any(0)] = 0
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    if gain[i, j] <= 0:
        return 0.0, np.zeros_like(slope)
    step = np.empty_like(slope)
    leaf = slopes[:, i, j] / (weights[:, i, j] + 1)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = leaf
    return float(gain[i, j]), step
