"""Gradient boosting and cross-validation settings."""

from __future__ import annotations

import math
from dataclasses import dataclass

SEED = 1001


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults are the tuned production values and do not depend on dataset size.

    Attributes:
        learning_rate: Shrinkage factor applied to each tree.
        max_leaves: Maximum leaves per tree. Spark grows trees level by level, so this also limits :attr:`depth`.
        max_depth: Maximum number of splits from root to leaf.
        max_rounds: Maximum number of trees per model.
        patience: Number of trees without an improvement in held-out AUC before early stopping.
        feature_fraction: Fraction of features considered at each split.
        row_fraction: Fraction of rows sampled for each tree.
        min_leaf_rows: Minimum number of rows per leaf.
        min_split_gain: Minimum variance reduction required to split a node.
        max_bins: Maximum number of bins per feature when searching for splits.
        trees_per_step: Number of trees fitted to the same residuals, on different samples, in shared passes over
            the data. At a low learning rate, residuals barely change over a few trees. Set to 1 to recompute
            them after every tree.
        chunk_rounds: Number of trees between AUC evaluations, checkpoints and early stopping checks.
        seed: Random seed for row and feature sampling.
    """

    learning_rate: float = 0.02
    max_leaves: int = 34
    max_depth: int = 8
    max_rounds: int = 10_000
    patience: int = 100
    feature_fraction: float = 0.9497036
    row_fraction: float = 0.8715623
    min_leaf_rows: int = 158
    min_split_gain: float = 0.0
    max_bins: int = 32
    trees_per_step: int = 5
    chunk_rounds: int = 25
    seed: int = SEED

    def __post_init__(self) -> None:
        count_fields = (
            "max_depth",
            "max_rounds",
            "patience",
            "min_leaf_rows",
            "trees_per_step",
            "chunk_rounds",
        )
        if min(getattr(self, name) for name in count_fields) < 1 or self.max_leaves < 2:
            raise ValueError(
                f"{', '.join(count_fields)} must be at least 1, and max_leaves at least 2"
            )

    @property
    def depth(self) -> int:
        """The effective depth: the largest at which a full tree satisfies both ``max_depth`` and ``max_leaves``."""
        return min(self.max_depth, int(math.log2(self.max_leaves)))


@dataclass(frozen=True)
class FoldSettings:
    """Settings for splitting labelled applicants into cross-validation folds."""

    count: int = 5
    stratified: bool = True
    seed: int = SEED

    @property
    def numbers(self) -> range:
        return range(1, self.count + 1)
