"""Exact near-duplicate search over embeddings, using tiled comparison in principal component order.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates each dot product in the
leading dimensions. The remaining dimensions can add at most the product of the two suffix norms
(Cauchy-Schwarz), so most pairs are pruned early with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.columns import require_columns
from riskloom.llm.batches import Batches
from riskloom.llm.components import with_component, connected_components, merge_roots
from riskloom.llm.storage import scratch_tables, stored
from riskloom.operators.ordering import with_positions

_STAGES = 4
_STRIP_ROWS = 128
_ROUNDING_TOLERANCE = 1e-9
_GROUP_COLUMNS = ["label", "dimensions"]


def embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.93, tile_size: int = 2048
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity, in double precision, is at least ``threshold``.

    For every input row, returns ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest reachable id) and ``kept``. Identical vectors are compared once. Each label is sorted along the first
    axis and split into tiles of ``tile_size``; a task compares two tiles and emits link counts and a spanning forest
    instead of all pairs. Tiles too far apart on that axis are skipped. Otherwise the cost is quadratic per label.

    A row is never linked if its id or label is null, or its vector is null, empty, zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to each other. A row with
    a null id has a null component and is kept. Empty input returns an empty result, and extra columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    require_columns(embeddings, ["vec_id", "embedding", "label"], "embeddings")
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    digest = struct(
        *[
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        ]
    )
    hashed = embeddings.select(
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        when(expr(is_valid), digest).alias("digest"),
    )

    with scratch_tables(embeddings.sparkSession) as scratch:
        first_values = [first(name).alias(name) for name in ("label", "embedding")]
        unique_vectors = hashed.dropna(subset="digest").groupBy("digest")
        unique_vectors = unique_vectors.agg(
            F.min("vec_id").alias("node"), count("*").alias("copies"), *first_values
        )
        unique_vectors = scratch.keep(
            unique_vectors.withColumn("dimensions", size("embedding"))
        )
        axes = compute_principal_axes(unique_vectors)
        tiles = scratch.keep(_assign_tiles(unique_vectors, axes, tile_size))
        matches = scratch.keep(
            _compare_tile_pairs(_build_tile_pairs(tiles, threshold), axes, threshold)
        )

        components = connected_components(scratch, matches.select("node", "root"))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        per_digest = with_component(
            unique_vectors.join(link_counts, "node", "left"),
            "node",
            components,
            "component",
        )
        per_digest = per_digest.selectExpr(
            "digest", "coalesce(links, 0) + copies - 1 AS links", "component"
        )
        valid_rows = hashed.join(scratch.keep(per_digest), "digest").select(
            "vec_id", "links", "component"
        )
        invalid_rows = hashed.filter("digest IS NULL").selectExpr(
            "vec_id", "0L", "vec_id AS component"
        )
        result = valid_rows.union(invalid_rows).toDF(
            "vec_id", "n_links", "component_id"
        )
        return stored(
            result.withColumn("kept", expr("vec_id <=> component_id")),
            "embedding-duplicates",
        )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return orthonormal axes as columns, by descending second moment of the unit vectors of the most common dimension."""
    most_common = (
        vectors.groupBy("dimensions")
        .count()
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    if most_common is None:
        return np.ones((1, 1))
    dim = most_common["dimensions"]

    def compute_second_moments(batches: Batches) -> Batches:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            total += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": cells, "moment": total.ravel()[cells]})

    embeddings = vectors.filter(col("dimensions") == dim).select("embedding")
    sums = (
        embeddings.mapInArrow(compute_second_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    lower_triangle = np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), dim * dim
    ).reshape(dim, dim)
    return np.ascontiguousarray(np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1])


@dataclass(frozen=True)
class Tile:
    """A block of vectors, their unit-length projections (``rotated``) and suffix norms after each stage (``remains``)."""

    vectors: np.ndarray
    rotated: np.ndarray
    stages: list[slice]
    remains: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> Tile:
        """Build a tile. Vectors whose dimension differs from ``axes`` are not rotated, which is exact but prunes less."""
        rotated = (
            _l2_normalize(vectors) @ axes
            if vectors.shape[1] == len(axes)
            else _l2_normalize(vectors)
        )
        boundaries = np.unique(
            np.linspace(0, vectors.shape[1], _STAGES + 1).astype(int)
        )
        suffix_norms = [
            np.linalg.norm(rotated[:, boundary:], axis=1) for boundary in boundaries[1:]
        ]
        return cls(
            vectors,
            rotated,
            [slice(*bounds) for bounds in pairwise(boundaries)],
            suffix_norms,
        )

    def links(
        self, other: Tile, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of linked pairs, one strip of rows at a time. Pairs within a tile are yielded only once."""
        for start in range(0, len(self.vectors), _STRIP_ROWS):
            rows = np.arange(start, min(start + _STRIP_ROWS, len(self.vectors)))
            columns = np.arange(start if other is self else 0, len(other.vectors))
            is_candidate = rows[:, None] < columns if other is self else True
            dots = 0.0
            for stage, left_norms, right_norms in zip(
                self.stages, self.remains, other.remains
            ):
                dots = (
                    dots + self.rotated[rows, stage] @ other.rotated[columns, stage].T
                )
                is_candidate = is_candidate & (
                    dots + np.outer(left_norms[rows], right_norms[columns])
                    >= threshold - _ROUNDING_TOLERANCE
                )
                active_rows, active_columns = np.flatnonzero(
                    is_candidate.any(axis=1)
                ), np.flatnonzero(is_candidate.any(axis=0))
                if not len(active_rows):
                    break
                rows = rows[active_rows]
                columns = columns[active_columns]
                dots, is_candidate = (
                    matrix.take(active_rows, 0).take(active_columns, 1)
                    for matrix in (dots, is_candidate)
                )
            else:
                left = self.vectors[rows]
                right = other.vectors[columns]
                cosines = (
                    left
                    @ right.T
                    / np.outer(
                        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
                    )
                )
                match_rows, match_columns = np.nonzero(
                    is_candidate & (cosines >= threshold)
                )
                yield rows[match_rows], columns[match_columns]


def _to_scaled_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert to doubles and scale each row by a power of two, which preserves cosines and avoids overflow when squaring."""
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_tiles(
    unique_vectors: DataFrame, axes: np.ndarray, tile_size: int
) -> DataFrame:
    """Add each vector's ``lead`` (projection onto the first axis), its ``tile`` and its group's ``last_tile``."""
    first_axis = axes[:, 0].copy()

    def project_onto_first_axis(batches: Batches) -> Batches:
        for batch in batches:
            projections = np.zeros(len(batch))
            matches_dim = batch["dimensions"].to_numpy() == len(first_axis)
            if matches_dim.any():
                projections[matches_dim] = (
                    _l2_normalize(
                        _to_scaled_matrix(batch["embedding"].filter(matches_dim))
                    )
                    @ first_axis
                )
            yield batch.append_column("lead", pa.array(projections))

    vectors = unique_vectors.select(*_GROUP_COLUMNS, "node", "copies", "embedding")
    projected = vectors.mapInArrow(
        project_onto_first_axis,
        vectors.withColumn("lead", lit(None).cast("double")).schema,
    )
    return with_positions(
        projected, ["lead", "node"], group_by=_GROUP_COLUMNS
    ).withColumns(
        {
            "tile": expr(f"position div {tile_size}"),
            "last_tile": expr(f"(position_total - 1) div {tile_size}"),
        }
    )


def _build_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Replicate each vector for each of its tile pairs (``low``, ``high``) that could contain a link."""
    ranges = tiles.groupBy(*_GROUP_COLUMNS, "tile", "last_tile").agg(
        F.min("lead").alias("first"), F.max("lead").alias("last")
    )
    low_tiles = ranges.selectExpr(
        *_GROUP_COLUMNS,
        "tile AS low",
        "last",
        "explode(sequence(tile, last_tile)) AS high",
    )
    high_tiles = ranges.selectExpr(*_GROUP_COLUMNS, "tile AS high", "first")
    max_distance = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    pairs = low_tiles.join(high_tiles, [*_GROUP_COLUMNS, "high"]).filter(
        col("first") - col("last") <= max_distance
    )
    pair_tiles = pairs.selectExpr(
        *_GROUP_COLUMNS,
        "low",
        "high",
        "explode(array_distinct(array(low, high))) AS tile",
    )
    return tiles.select(*_GROUP_COLUMNS, "tile", "node", "copies", "embedding").join(
        pair_tiles, [*_GROUP_COLUMNS, "tile"]
    )


def _compare_tile_pairs(
    pair_vectors: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Return ``links`` (a count that includes duplicates) and the union-find ``root`` per tile pair and linked ``node``."""
    broadcast_axes = pair_vectors.sparkSession.sparkContext.broadcast(axes)

    def compare_pair(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("tile")
        vectors = _to_scaled_matrix(pair["embedding"].combine_chunks())
        copies = pair["copies"].to_numpy()
        split = int(np.searchsorted(pair["tile"].to_numpy(), pair["high"][0].as_py()))
        high_tile = Tile.of(vectors[split:], broadcast_axes.value)
        low_tile = (
            Tile.of(vectors[:split], broadcast_axes.value) if split else high_tile
        )
        link_counts = np.zeros(len(pair), np.int64)
        roots = np.arange(len(pair))
        for low_indices, high_indices in low_tile.links(high_tile, threshold):
            np.add.at(link_counts, low_indices, copies[high_indices + split])
            np.add.at(link_counts, high_indices + split, copies[low_indices])
            merge_roots(roots, low_indices, high_indices + split)
        return pa.table(
            {
                "node": pair["node"],
                "links": link_counts,
                "root": pair["node"].take(roots),
            }
        ).filter(link_counts > 0)

    return pair_vectors.groupBy(*_GROUP_COLUMNS, "low", "high").applyInArrow(
        compare_pair, "node bigint, links bigint, root bigint"
    )
