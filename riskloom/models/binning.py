"""Weighted quantile binning of features. The bin boundaries are the candidate splits for the trees."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit, rand, size, transform

from riskloom.models.draws import hash_traversal_order, sample_row_indices
from riskloom.models.row_blocks import (
    EncodedFeatures,
    to_single_row_batch,
    iter_rows,
    numbers,
)
from riskloom.models.settings import BoostingSettings

_SAMPLE_ROWS = 10_000
_FEATURES_PER_GROUP = 16


@dataclass(frozen=True)
class Bins:
    """Each feature's bin boundaries (``cuts``) and highest-weight bin (``commonest``).

    A cell is a global bin index across all features.
    """

    cuts: Sequence[np.ndarray]
    commonest: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(cuts) + 1 for cuts in self.cuts])

    @cached_property
    def first_cells(self) -> np.ndarray:
        return (self.sizes.cumsum() - self.sizes).astype(
            np.min_scalar_type(self.sizes.sum())
        )

    @cached_property
    def cell_features(self) -> np.ndarray:
        return np.arange(len(self.cuts)).repeat(self.sizes)

    @cached_property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.sizes.max())


def find_bins(blocks: DataFrame, n_rows: int, settings: BoostingSettings) -> Bins:
    """Compute bins for blocks of ``features`` and ``weight`` by sampling about 10,000 of their ``n_rows`` rows."""
    max_bins = min(settings.max_bins, n_rows)
    fraction = min(1.0, max(max_bins**2, _SAMPLE_ROWS) / n_rows)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        sample_indices = sample_row_indices(settings.seed, partition_id, fraction)
        row_index = next(sample_indices)
        offset = 0
        total_weight = 0.0
        values = []
        weights = []
        for block in iter_rows(batches):
            block_weights = numbers(block["weight"])
            local_indices = []
            while row_index < offset + len(block_weights):
                local_indices.append(row_index - offset)
                row_index = next(sample_indices)
            values.append(EncodedFeatures.of(block["features"]).of_rows(local_indices))
            weights.append(block_weights[local_indices])
            offset = offset + len(block_weights)
            total_weight = np.append(total_weight, block_weights).cumsum()[-1]
        for start in range(0, values[0].shape[1] if values else 0, _FEATURES_PER_GROUP):
            group_values = np.concatenate(
                [matrix[:, start : start + _FEATURES_PER_GROUP] for matrix in values]
            )
            yield to_single_row_batch(
                first=start,
                part=partition_id,
                total=total_weight,
                weights=np.concatenate(weights),
                values=group_values,
            )

    def find_group_bins(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        weights = [numbers(serialized) for serialized in group["weights"]]
        values = np.concatenate(
            [numbers(serialized) for serialized in group["values"]]
        ).reshape(sum(map(len, weights)), -1)
        expected_weight = fraction * group["total"].to_numpy().cumsum()[-1]
        cuts, most_common_bins = zip(
            *[
                _find_feature_bins(column, weights, expected_weight, max_bins)
                for column in values.T
            ]
        )
        return pa.table(
            {
                "feature": group["first"][0].as_py() + np.arange(len(cuts)),
                "cuts": cuts,
                "bin": most_common_bins,
            }
        )

    samples = blocks.select("features", "weight").mapInArrow(
        sample_partition,
        "first bigint, part bigint, total double, weights binary, values binary",
    )
    feature_bins = samples.groupBy("first").applyInArrow(
        find_group_bins, "feature bigint, cuts array<double>, bin bigint"
    )
    feature_bins = feature_bins.toArrow().sort_by("feature")
    return Bins(
        [numbers(cuts) for cuts in feature_bins["cuts"]], feature_bins["bin"].to_numpy()
    )


def apply_bins(
    blocks: DataFrame, bins: Bins, n_trees: int, settings: BoostingSettings
) -> DataFrame:
    """Replace feature values with bin indices (``bins``) in blocks of ``features``, ``label`` and ``weight``.

    ``cells`` stores each row's global bin indices in CSR layout, omitting each feature's most common bin, and ``ends``
    holds the row offsets. ``drawn`` is a per-row mask of which of the ``n_trees`` trees sample that row.
    """

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            features = EncodedFeatures.of(block["features"])
            bin_indices = np.empty(features.codes.shape, bins.dtype)
            for i, levels in enumerate(np.split(features.levels, features.firsts[1:])):
                bin_indices[i] = (
                    bins.cuts[i]
                    .searchsorted(levels)
                    .astype(bin_indices.dtype)
                    .take(features.codes[i])
                )
            bins_by_row = np.ascontiguousarray(bin_indices.T)
            sparse_indices = np.flatnonzero(
                bins_by_row != bins.commonest.astype(bin_indices.dtype)
            )
            row_offsets = sparse_indices.searchsorted(
                np.arange(len(bins_by_row) + 1) * len(bin_indices)
            ).astype(np.int64)
            passthrough = {
                name: numbers(block[name]) for name in ("label", "weight", "drawn")
            }
            batch = to_single_row_batch(
                cells=(bins_by_row + bins.first_cells).take(sparse_indices),
                ends=row_offsets,
                **passthrough,
            )
            yield batch.append_column(
                "bins",
                pa.array([[feature_bins.tobytes() for feature_bins in bin_indices]]),
            )

    placeholders = array_repeat(lit(0), size("weight") * n_trees)
    sample_mask = transform(
        placeholders, lambda _: rand(settings.seed + 1) < settings.row_fraction
    ).alias("drawn")
    return blocks.select("features", "label", "weight", sample_mask).mapInArrow(
        assign_bins,
        "cells binary, ends binary, label binary, weight binary, drawn binary, bins array<binary>",
    )


def _find_feature_bins(
    values: np.ndarray,
    weights: Sequence[np.ndarray],
    expected_weight: float,
    max_bins: int,
) -> tuple[np.ndarray, int]:
    """Return the cut points and highest-weight bin for sampled values. ``weights`` has one array per partition.

    Zero is assigned the part of ``expected_weight`` not covered by nonzero values. With equal weights, a quantile often
    falls exactly between two cut points, so the floating-point summation order breaks the tie.
    """
    levels, codes = np.unique(values, return_inverse=True)
    codes_by_partition = np.split(
        codes, np.cumsum([len(part_weights) for part_weights in weights])
    )
    level_weights = sum(
        np.bincount(part_codes, part_weights, len(levels))
        for part_codes, part_weights in zip(codes_by_partition, weights)
    )
    levels, level_weights = levels[levels != 0], level_weights[levels != 0]
    zero_weight = (
        expected_weight
        - np.append(0.0, level_weights[hash_traversal_order(levels)]).cumsum()[-1]
    )
    if zero_weight > sys.float_info.epsilon * np.count_nonzero(values) * 100:
        zero_index = levels.searchsorted(0.0)
        levels, level_weights = np.insert(levels, zero_index, 0.0), np.insert(
            level_weights, zero_index, zero_weight
        )
    starts = (
        np.arange(1, len(levels))
        if len(levels) <= max_bins
        else _find_bin_starts(level_weights.cumsum(), expected_weight / max_bins)
    )
    return (levels[starts - 1] + levels[starts]) / 2, np.add.reduceat(
        level_weights, np.append(0, starts)
    ).argmax()


def _find_bin_starts(cumulative_weights: np.ndarray, stride: float) -> np.ndarray:
    """Return the bin start indices, where the preceding cumulative weight is closest to the next multiple of ``stride``."""
    starts, i, target = [], 0, stride
    while (i := max(i + 1, cumulative_weights.searchsorted(target))) < len(
        cumulative_weights
    ):
        if abs(cumulative_weights[i - 1] - target) < abs(
            cumulative_weights[i] - target
        ):
            starts.append(i)
            target += stride
    return np.array(starts, np.int64)
