"""Level-wise training of multiple weighted regression trees, with one pass over the binned rows per level.

Each task builds a histogram per node, and Spark merges them across partitions. For each feature and bin, a histogram
holds the sums of weight, weight * label and weight * label^2, plus the row count. Most are derived by subtraction:
a large node's histogram is its parent's minus its sibling's, and a feature's most frequent bin is the node total minus
the other bins. Large roots with overlapping samples share one pass over all rows, and each then subtracts its
out-of-bag rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.models.binning import Bins
from riskloom.models.draws import sample_feature_subsets, hash_traversal_order
from riskloom.models.row_blocks import to_single_row_batch, iter_rows, numbers
from riskloom.models.settings import BoostingSettings
from riskloom.models.trees import LEAF, Ensemble, Tree

# Nodes up to this size are aggregated directly: their splits often tie, and subtraction rounding would break the ties.
_SMALL_ROW_THRESHOLD = 2_000
_ROW_BATCH_SIZE = 256
_NODES_PER_TASK = 20
_WEIGHT, _LABEL, _SQUARE, _ROWS = range(4)


@dataclass(eq=False)
class _Node:
    tree: int
    rows: float
    sums: np.ndarray | None = None
    histogram: np.ndarray | None = None
    feature: int = LEAF
    last_left_bin: int = 0
    children: tuple[_Node, ...] = ()

    @property
    def mean(self) -> float:
        return self.sums[_LABEL] / self.sums[_WEIGHT] if self.sums[_WEIGHT] else 0.0

    def descendants(self) -> list[_Node]:
        return [
            self,
            *(node for child in self.children for node in child.descendants()),
        ]

    def pruned(self) -> _Node:
        """Prune splits that do not affect predictions, in place, and return the subtree's root."""
        self.children = tuple(child.pruned() for child in self.children)
        leaves = [child for child in self.children if not child.children]
        return (
            leaves[0] if len(leaves) == 2 and leaves[0].mean == leaves[1].mean else self
        )

    def as_tree(
        self, threshold: Callable[[_Node], float], value: Callable[[_Node], float]
    ) -> Tree:
        node_ids = {node: index for index, node in enumerate(self.descendants())}
        left, right = np.array(
            [
                [node_ids[child] for child in node.children or (node, node)]
                for node in node_ids
            ]
        ).T
        thresholds = np.array(
            [threshold(node) if node.children else 0.0 for node in node_ids]
        )
        return Tree(
            np.array([node.feature for node in node_ids]),
            thresholds,
            left,
            right,
            np.array([*map(value, node_ids)]),
        )


class _BinnedBlock:
    """Task-local view of binned rows. Statistics are packed into complex numbers to accumulate two sums at once."""

    def __init__(self, stored: pa.StructScalar, bins: Bins) -> None:
        label = numbers(stored["label"])
        weight = numbers(stored["weight"])
        offsets = numbers(stored["ends"], np.int64)
        by_feature = [numbers(feature, bins.dtype) for feature in stored["bins"]]
        self.found = np.array(by_feature).reshape(len(by_feature), len(label)).T
        self.drawn = numbers(stored["drawn"], bool).reshape(len(label), -1).T
        buffers = [
            None,
            pa.py_buffer(offsets * bins.first_cells.itemsize),
            stored["cells"].as_buffer(),
        ]
        self._cells = pa.Array.from_buffers(pa.large_binary(), len(label), buffers)
        self._lengths = np.diff(offsets)
        self._terms = np.array(
            [weight + 1j * (weight * label), weight * label * label + 1j]
        )
        self._bins = bins

    @property
    def samples_overlap(self) -> bool:
        """Whether the trees' samples total more rows than one full pass plus every tree's out-of-bag rows."""
        return 2 * np.count_nonzero(self.drawn) > self.drawn.size + len(self.found)

    def add_samples(self, trees: Sequence[int], sums: np.ndarray) -> None:
        """Accumulate each tree's sample by subtracting its out-of-bag sums from the sums over all rows."""
        total_sums = np.zeros_like(sums[0])
        out_of_bag_sums = np.zeros_like(sums)
        self.add(np.arange(len(self.found)), total_sums, in_full=False)
        for tree, tree_out_of_bag_sums in zip(trees, out_of_bag_sums):
            self.add(
                np.flatnonzero(~self.drawn[tree]), tree_out_of_bag_sums, in_full=False
            )
        sums += total_sums - out_of_bag_sums

    def add(self, rows: np.ndarray, sums: np.ndarray, in_full: bool) -> None:
        """Add rows to a node's totals and histogram cells, skipping the most frequent bins unless ``in_full``."""
        first_cells = self._bins.first_cells
        sums[:, -1] += self._terms.take(rows, axis=1).sum(axis=1)
        for start in range(0, len(rows), _ROW_BATCH_SIZE):
            batch_rows = rows[start : start + _ROW_BATCH_SIZE]
            lengths = self._lengths[batch_rows]
            cells = np.frombuffer(
                self._cells.take(batch_rows).buffers()[2],
                first_cells.dtype,
                lengths.sum(),
            ).astype(np.intp)
            if in_full:
                dense_cells = np.tile(
                    first_cells + self._bins.commonest, (len(batch_rows), 1)
                )
                dense_cells[
                    np.arange(len(batch_rows)).repeat(lengths),
                    self._bins.cell_features[cells],
                ] = cells
                cells = dense_cells.ravel()
                lengths = len(first_cells)
            for packed_sums, terms in zip(sums, self._terms):
                np.add.at(packed_sums, cells, terms[batch_rows].repeat(lengths))


def grow_forest(
    blocks: DataFrame, rows: int, bins: Bins, trees: int, settings: BoostingSettings
) -> list[Tree]:
    """Fit trees that predict the weighted mean label, using blocks from :func:`~riskloom.models.binning.apply_bins`."""
    subsets = sample_feature_subsets(
        settings.seed, len(bins.cuts), settings.feature_fraction
    )
    roots = [_Node(tree, rows) for tree in range(trees)]
    level, parents = roots[::-1], []
    for _ in range(settings.depth):
        if not level:
            break
        _fill_histograms(blocks, bins, roots, level, parents)
        for node, subset in zip(level, subsets):
            _split_node(node, subset, bins, settings)
        tree_ids = np.unique([float(node.tree) for node in level])
        parents = [
            node
            for tree in tree_ids[hash_traversal_order(tree_ids)]
            for node in level
            if node.tree == tree
        ]
        children = [child for parent in parents for child in parent.children]
        level = [
            child
            for child in children[::-1]
            if abs(_variance(child.sums)) >= sys.float_info.epsilon
        ]
    return [
        root.pruned().as_tree(
            lambda node: bins.cuts[node.feature][node.last_left_bin],
            lambda node: node.mean,
        )
        for root in roots
    ]


def _fill_histograms(
    blocks: DataFrame,
    bins: Bins,
    roots: Sequence[_Node],
    level: Sequence[_Node],
    parents: Sequence[_Node],
) -> None:
    """Populate the histogram of each node in ``level``, with shape (statistics, features, bins)."""
    derived_from = {}
    for parent in parents:
        if parent.children:
            smaller, larger = sorted(parent.children, key=lambda child: child.rows)
            if larger in level and larger.rows > _SMALL_ROW_THRESHOLD:
                derived_from[larger] = parent, smaller
    nodes_to_aggregate = list(
        dict.fromkeys(
            derived_from[node][1] if node in derived_from else node for node in level
        )
    )

    bin_mask = np.arange(bins.sizes.max()) < bins.sizes[:, None]
    for node, sums in zip(
        nodes_to_aggregate,
        _cell_sums(blocks, bins, roots, nodes_to_aggregate),
        strict=True,
    ):
        node.histogram = np.zeros((len(sums), *bin_mask.shape))
        node.histogram[:, bin_mask] = sums[:, :-1]
        if node.rows > _SMALL_ROW_THRESHOLD:
            node.histogram[:, np.arange(len(bin_mask)), bins.commonest] = sums[
                :, -1:
            ] - node.histogram.sum(axis=2)
    for node, (parent, sibling) in derived_from.items():
        node.histogram = parent.histogram - sibling.histogram
    for parent in parents:
        parent.histogram = None


def _cell_sums(
    blocks: DataFrame, bins: Bins, roots: Sequence[_Node], nodes: Sequence[_Node]
) -> list[np.ndarray]:
    """Return each node's per-cell sums, followed by its totals. Only small nodes populate the most frequent bins."""
    num_slots = len(nodes)
    slot_by_node = {node: slot for slot, node in enumerate(nodes)}
    routes = [
        root.as_tree(
            lambda node: node.last_left_bin, lambda node: slot_by_node.get(node, -1)
        )
        for root in roots
    ]
    routes = Ensemble(
        [f"bins[{feature}]" for feature in range(len(bins.cuts))], 0.0, routes
    ).first(len(routes))
    node_specs = [(node.tree, node.rows <= _SMALL_ROW_THRESHOLD) for node in nodes]
    all_large_roots = all(
        node in roots and node.rows > _SMALL_ROW_THRESHOLD for node in nodes
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_slots, 2, bins.sizes.sum() + 1), np.complex128)
        for stored in iter_rows(batches):
            block = _BinnedBlock(stored, bins)
            if all_large_roots and block.samples_overlap:
                block.add_samples([tree for tree, _ in node_specs], sums)
                continue
            row_slots = [
                np.where(in_bag, route.predict(block.found), -1)
                for route, in_bag in zip(routes.trees, block.drawn)
            ]
            for slot, (tree, in_full) in enumerate(node_specs):
                block.add(np.flatnonzero(row_slots[tree] == slot), sums[slot], in_full)
        for slot, node_sums in enumerate(sums):
            yield to_single_row_batch(
                slot=slot, part=TaskContext.get().partitionId(), sums=node_sums
            )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        sums = sum(
            numbers(group["sums"][index])
            for index in np.argsort(group["part"].to_numpy())
        )
        return pa.table(to_single_row_batch(slot=group["slot"][0].as_py(), sums=sums))

    split_bins = expr(f"CAST(array({', '.join(routes.columns)}) AS array<binary>)")
    partial_sums = blocks.withColumn("bins", split_bins).mapInArrow(
        aggregate_partition, "slot bigint, part bigint, sums binary"
    )
    by_node = partial_sums.repartition(
        math.ceil(num_slots / _NODES_PER_TASK), "slot"
    ).groupBy("slot")
    merged = by_node.applyInArrow(
        merge_partial_sums, "slot bigint, sums binary"
    ).toArrow()
    return [
        numbers(sums).reshape(2, -1, 2).swapaxes(1, 2).reshape(4, -1)
        for sums in merged.sort_by("slot")["sums"]
    ]


def _split_node(
    node: _Node, subset: np.ndarray, bins: Bins, settings: BoostingSettings
) -> None:
    """Apply the valid split with the largest variance reduction, if any. Ties go to the first candidate."""
    features = subset[bins.sizes[subset] > 1]
    left = node.histogram[:, features if len(features) else subset].cumsum(axis=2)
    left, right = left.reshape(len(left), -1), (left[:, :, -1:] - left).reshape(
        len(left), -1
    )
    if node.sums is None:
        node.sums = left[:, 0] + right[:, 0]
    candidates = np.flatnonzero(
        np.minimum(left[_ROWS], right[_ROWS]) >= settings.min_leaf_rows
    )
    if not len(candidates):
        return
    left, right = left.take(candidates, axis=1), right.take(candidates, axis=1)
    weight = left[_WEIGHT] + right[_WEIGHT]
    gain = (
        _variance(node.sums)
        - left[_WEIGHT] / weight * _variance(left)
        - right[_WEIGHT] / weight * _variance(right)
    )
    best = gain.argmax()
    if gain[best] > 0 and gain[best] >= settings.min_split_gain:
        feature_index, node.last_left_bin = divmod(
            candidates[best], node.histogram.shape[2]
        )
        node.feature = features[feature_index]
        node.children = tuple(
            _Node(node.tree, side[_ROWS, best], side[:, best].copy())
            for side in (left, right)
        )


def _variance(sums: np.ndarray) -> np.ndarray:
    return (sums[_SQUARE] - sums[_LABEL] * sums[_LABEL] / sums[_WEIGHT]) / sums[_WEIGHT]
