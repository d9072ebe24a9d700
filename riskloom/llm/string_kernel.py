"""The gap-weighted subsequence kernel (Lodhi et al. 2002), and a support vector machine on Nyström landmarks.

String similarity is measured by shared three-character subsequences, contiguous or not. Each skipped character
multiplies a subsequence's weight by ``decay``, so an insertion down-weights a match instead of breaking it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_ALPHABET_SIZE = 128
_OPENING = 0
_CLOSING = 1
_FIRST_DIGIT = 2
_FIRST_LETTER = 12
_FIRST_OTHER = 38
_CELL_BATCH_SIZE = 1 << 17
_NUM_FEATURES = _ALPHABET_SIZE**3


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised subsequence kernel for short, non-empty strings, padded with start and end markers.

    Digits and a-z each have their own symbol. All other characters are hashed into 90 buckets by code point.
    """

    decay: float = 0.7

    def gram(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between ``strings`` and ``landmarks``."""
        landmark_indices, feature_ids, values = self._entries(landmarks)
        unique_features, inverse = np.unique(feature_ids, return_inverse=True)
        dense = np.zeros((len(unique_features) + 1, len(landmarks)), np.float32)
        feature_to_row = np.full(_NUM_FEATURES, len(unique_features), np.int32)
        np.add.at(dense, (inverse, landmark_indices), values)
        feature_to_row[unique_features] = np.arange(len(unique_features))
        gram = np.zeros((len(strings), len(landmarks)), np.float32)
        for indices, features, weights, norms in self._expanded(strings):
            for i, feature_rows, norm in zip(indices, feature_to_row[features], norms):
                gram[i] = weights @ dense[feature_rows] / norm
        return gram

    def combine(
        self, landmarks: Sequence[str], coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sum of the landmarks as a sparse vector of feature ids and weights."""
        landmark_indices, feature_ids, values = self._entries(landmarks)
        unique_features, inverse = np.unique(feature_ids, return_inverse=True)
        return unique_features, np.bincount(
            inverse, values * coefficients[landmark_indices]
        )

    def against(
        self, strings: Sequence[str], sparse_weights: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Compute ``gram(strings, landmarks) @ coefficients`` at a cost independent of the number of landmarks."""
        dense_weights = np.zeros(_NUM_FEATURES, np.float32)
        products = np.zeros(len(strings))
        dense_weights[sparse_weights[0]] = sparse_weights[1]
        for indices, features, weights, norms in self._expanded(strings):
            products[indices] = dense_weights.take(features) @ weights / norms
        return products

    def _entries(self, strings: Sequence[str]) -> list[np.ndarray]:
        parts = [
            (
                np.repeat(indices, len(weights)),
                features.ravel(),
                np.outer(1 / norms, weights).ravel(),
            )
            for indices, features, weights, norms in self._expanded(strings)
        ]
        return [np.concatenate(column) for column in zip(*parts)]

    def _expanded(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices, subsequence features, gap weights and norms for each batch of equal-length strings."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        symbols = _encode_symbols("".join(strings))
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths).tolist():
            first, second, third = np.array(list(combinations(range(length + 2), 3))).T
            weights = (self.decay ** (third - first - 2)).astype(np.float32)
            group_indices = np.flatnonzero(lengths == length)
            batch_size = max(1, _CELL_BATCH_SIZE // len(weights))
            for indices in np.split(
                group_indices, range(batch_size, len(group_indices), batch_size)
            ):
                padded = np.full((len(indices), length + 2), _CLOSING)
                padded[:, 0], padded[:, 1:-1] = (
                    _OPENING,
                    symbols[starts[indices, None] + np.arange(length)],
                )
                features = (
                    (padded * _ALPHABET_SIZE**2)[:, first]
                    + (padded * _ALPHABET_SIZE)[:, second]
                    + padded[:, third]
                )
                yield indices, features, weights, self._norms(padded)

    def _norms(self, padded: np.ndarray) -> np.ndarray:
        """Compute ``sqrt(k(s, s))`` per string, summing left times right match weights over equal middle symbols."""
        gaps = np.subtract.outer(np.arange(padded.shape[1]), np.arange(padded.shape[1]))
        gap_weights = np.where(gaps > 0, self.decay ** np.abs(gaps - 1), 0).astype(
            np.float32
        )
        matches = (padded[:, :, None] == padded[:, None, :]).astype(np.float32)
        return np.sqrt(
            (
                matches
                * (gap_weights @ matches @ gap_weights.T)
                * (gap_weights.T @ matches @ gap_weights)
            ).sum(axis=(1, 2))
        )


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM: ``margin(s) = sum(coefficient * kernel(s, landmark)) + bias``, with the sum stored in ``combined``."""

    kernel: SubsequenceKernel
    combined: tuple[np.ndarray, np.ndarray]
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        strings: Sequence[str],
        costs: np.ndarray,
    ) -> KernelMachine:
        """Train on the Nyström features of strings. A cost's sign is the label and its magnitude the sample weight.

        Adds a heavily weighted negative example with zero similarity to every landmark, so that out-of-distribution
        strings are classified as negative.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.gram(landmarks, landmarks).astype(float)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = np.pad(
            kernel.gram(strings, landmarks) @ whitening.astype(np.float32),
            [(0, 1), (0, 1)],
        )
        features[:, -1], costs = 1, np.append(costs, -np.abs(costs).sum())
        weights = fit_squared_hinge(features, np.sign(costs), np.abs(costs))
        return cls(
            kernel,
            kernel.combine(landmarks, whitening @ weights[:-1]),
            float(weights[-1]),
        )

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        return self.kernel.against(strings, self.combined) + self.bias


def fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit the linear SVM ``min |w|^2 + sum(cost * max(0, 1 - label * x.w)^2)`` by Newton's method (Chapelle 2007)."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1], features.dtype)
    while True:
        is_support = labels * (features @ weights) < 1
        scaled_features = features[is_support]
        sqrt_costs = np.sqrt(costs[is_support], dtype=features.dtype)
        scaled_features *= sqrt_costs[:, None]
        rhs = scaled_features.T @ np.where(
            labels[is_support] > 0, sqrt_costs, -sqrt_costs
        )
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) + scaled_features.T @ scaled_features, rhs
        ).astype(features.dtype)
        next_weights = min(
            (
                weights + 0.5**halvings * (newton_weights - weights)
                for halvings in range(8)
            ),
            key=objective,
        )
        if objective(next_weights) >= objective(weights) * (1 - 1e-6):
            return min(weights, next_weights, key=objective)
        weights = next_weights


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    digit = code_points - ord("0")
    letter = code_points - ord("a")
    return np.select(
        [(digit >= 0) & (digit < 10), (letter >= 0) & (letter < 26)],
        [_FIRST_DIGIT + digit, _FIRST_LETTER + letter],
        _FIRST_OTHER + code_points % (_ALPHABET_SIZE - _FIRST_OTHER),
    )
