"""Exact k-nearest-neighbour search over low-dimensional integer points.

A k-d tree partitions the space into cells with similar candidate counts. Searching a query's home cell gives an upper
bound on its search radius, and the query is then replicated to the other cells within that radius. Matching candidates
are sent back to the home cell, deduplicated across its queries, so neighbour lists are never materialized or shuffled.
The split points come from a sample, but affect only how work is distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.arrays import to_matrix
from riskloom.sources.workspace import checkpointed

_SAMPLES_PER_CELL = 16
_MAX_TREE_DEPTH = 19
_QUERIES_PER_TASK = 8192
_MAX_DISTANCES_PER_BATCH = 1 << 19
_UNLIMITED = 1 << 62
_CANDIDATES_SCHEMA = (
    "id bigint, point array<bigint>, label int, place int, cell bigint, copy bigint"
)
_NEIGHBOURS_SCHEMA = (
    "neighbours array<struct<squared_distance: bigint, id: bigint, label: int>>"
)


@dataclass(frozen=True)
class _KDTree:
    """A balanced k-d tree. Node ``n`` (1-based) splits ``axes[n]`` at ``cuts[n]`` into children ``2n`` and ``2n + 1``.

    Points get a fractional jitter derived from their id, so that runs of equal values can also be split.
    """

    width: int
    levels: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame, width: int, cell_size: int) -> _KDTree:
        count = max(1, candidates.count())
        levels = min(_MAX_TREE_DEPTH, max(0, math.ceil(math.log2(count / cell_size))))
        sampled = candidates.sample(
            min(1.0, (_SAMPLES_PER_CELL << levels) / count), seed=0
        ).toArrow()
        points = to_matrix(sampled["point"].combine_chunks(), width)
        axes = np.zeros(1 << levels, np.int64)
        cuts = np.zeros(1 << levels)
        samples_by_node = {1: _jitter_points(points, sampled["id"].to_numpy())}
        for node in range(1, 1 << levels):
            sample = samples_by_node.pop(node)
            if len(sample):
                axes[node] = sample.std(axis=0).argmax()
                cuts[node] = np.median(sample[:, axes[node]])
            is_right = sample[:, axes[node]] >= cuts[node]
            samples_by_node[2 * node], samples_by_node[2 * node + 1] = (
                sample[~is_right],
                sample[is_right],
            )
        return cls(width, levels, axes, cuts)

    def place(self, rows: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the leaf node that contains each row's point."""

        @arrow_udf("bigint")
        def find_cell(points: pa.Array, ids: pa.Array) -> pa.Array:
            jittered = _jitter_points(to_matrix(points, self.width), ids.to_numpy())
            node = np.ones(len(ids), np.int64)
            for _ in range(self.levels):
                node = 2 * node + (
                    jittered[np.arange(len(node)), self.axes[node]] >= self.cuts[node]
                )
            return pa.array(node)

        return rows.withColumn("cell", find_cell("point", "id"))

    def send_within_reach(self, queries: DataFrame) -> DataFrame:
        """Replicate each query from its ``cell`` to every other cell that may be within its squared radius, ``reach``."""

        def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_matrix(batch["point"], self.width)
                radius_sq = batch["reach"].to_numpy()
                idx = np.arange(len(batch))
                node = np.ones(len(batch), np.int64)
                for _ in range(self.levels):
                    delta = points[idx, self.axes[node]] - np.floor(
                        self.cuts[node]
                    ).astype(np.int64)
                    crosses_split = delta * delta <= radius_sq[idx]
                    left = crosses_split | (delta < 0)
                    right = crosses_split | (delta > 0)
                    idx = np.append(idx[left], idx[right])
                    node = np.append(2 * node[left], 2 * node[right] + 1)
                is_remote = node != batch["cell"].to_numpy()[idx]
                cell_field_idx = batch.schema.get_field_index("cell")
                yield batch.take(idx[is_remote]).set_column(
                    cell_field_idx, "cell", pa.array(node[is_remote])
                )

        return queries.mapInArrow(replicate, queries.schema)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, width: int, cell_size: int = 2048
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, excluding its own id, or all of them if there are fewer.

    Both inputs need a non-null ``id`` and a ``point`` of ``width`` integers; candidates also need unique ids and a
    ``label``. Each distinct query row keeps its columns and gains ``neighbours``, an array of ``squared_distance, id,
    label`` structs sorted by those fields. ``cell_size`` should be well above ``k`` and does not affect the result.
    """
    # Only the first k + 1 candidates at a given point can be neighbours. Spark applies this limit before the shuffle.
    rank = expr("row_number() OVER (PARTITION BY point ORDER BY id)")
    pruned = checkpointed(
        candidates.select("id", "point", "label", rank.alias("place")).where(
            f"place <= {k + 1}"
        )
    )
    tree = _KDTree.fit(pruned, width, cell_size)
    indexed_candidates = checkpointed(tree.place(pruned))
    indexed_queries = checkpointed(
        tree.place(queries.groupBy(*queries.columns).agg(F.count("*").alias("repeats")))
    )
    salted, local = _salt_skewed_cells(
        indexed_queries.withColumn("reach", lit(_UNLIMITED)), indexed_candidates
    )

    def compute_radius(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        radii_sq = [
            radius_sq
            for _, _, radius_sq in _iter_distance_batches(
                cell_queries, cell_candidates, k, width
            )
        ]
        routing = {
            "home": cell_queries["cell"],
            "home_copy": cell_queries["copy"],
            "reach": np.concatenate(radii_sq),
        }
        return pa.table(
            {name: cell_queries[name] for name in ("id", "point", "cell")} | routing
        )

    def route_matches(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        cell_candidates, matches = cell_candidates.sort_by("id"), []
        for batch, idx, match_idx, _ in _iter_nearest_pairs(
            cell_queries, cell_candidates, k, width
        ):
            pairs = pa.table(
                {
                    "cell": batch["home"].take(idx),
                    "copy": batch["home_copy"].take(idx),
                    "near": match_idx,
                }
            )
            matches.append(_drop_duplicates(pairs))
        matches = _drop_duplicates(pa.concat_tables(matches))
        match_columns = {
            name: cell_candidates[name].take(matches["near"])
            for name in cell_candidates.column_names
        }
        return pa.table(
            match_columns | {"cell": matches["cell"], "copy": matches["copy"]}
        )

    def find_neighbours(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        cell_candidates = cell_candidates.sort_by(
            [("id", "ascending"), ("label", "ascending")]
        )
        neighbour_lists = []
        ids = cell_candidates["id"].to_numpy()
        labels = cell_candidates["label"].to_numpy()
        for batch, query_idx, match_idx, distances in _iter_nearest_pairs(
            cell_queries, cell_candidates, k, width
        ):
            fields = pa.record_batch(
                {
                    "squared_distance": distances,
                    "id": ids[match_idx],
                    "label": labels[match_idx],
                }
            )
            offsets = np.searchsorted(query_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            neighbour_lists.append(
                pa.ListArray.from_arrays(offsets, fields.to_struct_array())
            )
        return cell_queries.append_column(
            "neighbours", pa.concat_arrays(neighbour_lists)
        )

    probe_schema = "id bigint, point array<bigint>, cell bigint, home bigint, home_copy bigint, reach bigint"
    probes = checkpointed(
        tree.send_within_reach(
            _apply_per_cell(salted, local, compute_radius, probe_schema)
        )
    )
    remote = _apply_per_cell(
        *_salt_skewed_cells(probes, indexed_candidates),
        route_matches,
        _CANDIDATES_SCHEMA,
    ).distinct()
    schema = ", ".join(
        [*map(" ".join, queries.dtypes), "repeats int", _NEIGHBOURS_SCHEMA]
    )
    results = _apply_per_cell(
        salted, local.unionByName(remote), find_neighbours, schema
    )
    # Duplicate query rows collapse into one, so merge their neighbour lists and keep the top k.
    merged = F.slice(sort_array(flatten(array_repeat("neighbours", "repeats"))), 1, k)
    nearest = when(col("repeats") > 1, merged).otherwise(col("neighbours"))
    return results.select(*queries.columns, nearest.alias("neighbours"))


def _jitter_points(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return points + (ids % 65521 * 40503 % 65521 / 65521)[:, None]


def _salt_skewed_cells(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``copy`` salt to checkpointed queries and replicate candidates per salt, splitting hot cells across tasks."""
    # Safe to broadcast: there is at most one row per cell, and the tree depth is capped.
    num_salts = broadcast(
        queries.groupBy("cell").agg(
            ceil(F.count("*") / _QUERIES_PER_TASK).alias("copy")
        )
    )
    salted = queries.join(num_salts, "cell").select(
        *queries.columns, pmod(xxhash64("id"), "copy").alias("copy")
    )
    all_salts = explode(sequence(lit(0), col("copy") - 1))
    return salted, candidates.join(num_salts, "cell").withColumn("copy", all_salts)


def _apply_per_cell(
    queries: DataFrame,
    candidates: DataFrame,
    func: Callable[..., pa.Table],
    columns: str,
) -> DataFrame:
    """Cogroup queries and candidates by cell and salt, and apply ``func`` to each group."""
    schema = StructType.fromDDL(columns)

    def apply_and_cast(left: pa.Table, right: pa.Table) -> pa.Table:
        arrow_schema = to_arrow_schema(schema)
        return (
            func(left, right).select(schema.names).cast(arrow_schema)
            if len(left)
            else arrow_schema.empty_table()
        )

    # Both sides may share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    grouped = queries.toDF(*queries.columns).groupBy("cell", "copy")
    return grouped.cogroup(
        candidates.toDF(*candidates.columns).groupBy("cell", "copy")
    ).applyInArrow(apply_and_cast, schema)


def _iter_distance_batches(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> Iterator[tuple]:
    """Yield query batches, their squared distances to all candidates, and squared radii capped at the ``k``-th nearest."""
    candidate_coords = to_matrix(candidates["point"].combine_chunks(), width).T.copy()
    ids = candidates["id"].to_numpy()
    for batch in queries.combine_chunks().to_batches(
        max(1, _MAX_DISTANCES_PER_BATCH // max(1, len(candidates)))
    ):
        points = to_matrix(batch["point"], width)
        radius_sq = batch["reach"].to_numpy()
        distances, deltas = np.zeros((2, len(batch), len(candidates)), np.int64)
        for axis in range(width):
            distances += np.square(
                np.subtract(points[:, axis, None], candidate_coords[axis], out=deltas),
                out=deltas,
            )
        distances[batch["id"].to_numpy()[:, None] == ids] = _UNLIMITED + 1
        if len(ids) >= k:
            radius_sq = np.minimum(radius_sq, np.partition(distances, k - 1)[:, k - 1])
        yield batch, distances, radius_sq


def _iter_nearest_pairs(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> Iterator[tuple]:
    """Yield query batches with the query index, candidate index and squared distance of top-k pairs, stably sorted."""
    for batch, distances, radius_sq in _iter_distance_batches(
        queries, candidates, k, width
    ):
        query_idx, match_idx = np.nonzero(distances <= radius_sq[:, None])
        match_idx = match_idx[np.lexsort((distances[query_idx, match_idx], query_idx))]
        in_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        query_idx = query_idx[in_top_k]
        match_idx = match_idx[in_top_k]
        yield batch, query_idx, match_idx, distances[query_idx, match_idx]


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])
