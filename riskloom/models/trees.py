"""Fitted trees stored as flat arrays.

Scoring at the best round, learning curves, split counts and reason codes all need access to individual trees, so
the trees are stored separately and applied to Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel arrays, with one entry per node and the root at index 0.

    A row goes ``left`` if its value of ``feature`` is at most ``threshold``. Leaves have the feature ``LEAF``
    and point to themselves. ``value`` is the tree's log-odds contribution for a row ending at that node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def steps(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every row's current and next node at each level, until all rows reach a leaf."""
        row_indices = np.arange(len(values))
        node = np.zeros(len(values), dtype=np.int64)
        while ((feature := self.feature[node]) != LEAF).any():
            child = np.where(
                values[row_indices, feature] <= self.threshold[node],
                self.left[node],
                self.right[node],
            )
            yield node, child
            node = child

    def predict(self, values: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(values), dtype=np.int64)
        for _, child in self.steps(values):
            leaf = child
        return self.value[leaf]

    def renumbered(self, index_map: Mapping[int, int]) -> Tree:
        """Return a copy of the tree with its feature indices remapped by ``index_map``."""
        feature = np.array([index_map.get(old, LEAF) for old in self.feature.tolist()])
        return Tree(feature, self.threshold, self.left, self.right, self.value)


@dataclass(frozen=True)
class Ensemble:
    """Boosted trees over ``columns``. Prediction methods take a 2-D array of those columns' values."""

    columns: Sequence[str]
    bias: float
    trees: Sequence[Tree]

    def first(self, rounds: int) -> Ensemble:
        """Return the model truncated to its first ``rounds`` trees, keeping only the columns they split on."""
        trees = self.trees[:rounds]
        used_features = sorted(
            {feature for tree in trees for feature in tree.feature.tolist()} - {LEAF}
        )
        index_map = {old: new for new, old in enumerate(used_features)}
        return Ensemble(
            [self.columns[old] for old in used_features],
            self.bias,
            [tree.renumbered(index_map) for tree in trees],
        )

    def over(self, columns: Sequence[str]) -> Ensemble:
        """Return the model remapped to the input ``columns``, which must include all of its current columns."""
        index_map = {
            old: columns.index(column) for old, column in enumerate(self.columns)
        }
        return Ensemble(
            columns, self.bias, [tree.renumbered(index_map) for tree in self.trees]
        )

    def split_counts(self) -> Counter[str]:
        """Count the splits on each column."""
        return Counter(
            self.columns[feature]
            for tree in self.trees
            for feature in tree.feature
            if feature != LEAF
        )

    def staged_log_odds(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative log-odds of default after each tree."""
        log_odds = np.full(len(values), self.bias)
        for tree in self.trees:
            log_odds = log_odds + tree.predict(values)
            yield log_odds

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Predict the log-odds of default using all trees."""
        return sum(
            (tree.predict(values) for tree in self.trees),
            np.full(len(values), self.bias),
        )

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of default."""
        return np.exp(-np.logaddexp(0.0, -self.log_odds(values)))

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return each column's contribution to each row's log-odds, summed along the row's decision paths.

        A row's contributions sum to its log-odds minus the baseline (the bias plus the root values).
        """
        row_indices = np.arange(len(values))
        contributions = np.zeros(values.shape)
        for tree in self.trees:
            for node, child in tree.steps(values):
                contributions[row_indices, tree.feature[node]] += (
                    tree.value[child] - tree.value[node]
                )
        return contributions

    def to_dict(self) -> dict[str, Any]:
        trees = [
            {field.name: getattr(tree, field.name).tolist() for field in fields(Tree)}
            for tree in self.trees
        ]
        return {"columns": list(self.columns), "bias": self.bias, "trees": trees}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Ensemble:
        trees = [
            Tree(**{name: np.array(entries) for name, entries in tree.items()})
            for tree in data["trees"]
        ]
        return cls(data["columns"], data["bias"], trees)
