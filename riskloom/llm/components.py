"""Distributed connected components, computed without collecting the graph on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from riskloom.llm.storage import ScratchSpace


def connected_components(scratch: ScratchSpace, edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node connected to a smaller one by ``edges``, a table of two id columns.

    The component id is the smallest reachable id. Each iteration points every node at its grandparent (pointer jumping)
    and moves its other edges to its parent, so long chains shrink geometrically. Minima are aggregated map-side, and
    both sides of each join are materialized, which lets Spark split the skewed partitions of a very large component.
    """
    pointers = scratch.keep(_canonicalize_edges(edges.toDF("one", "other")))
    while True:
        min_parents = scratch.keep(
            pointers.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents = min_parents.toDF("parent", "above")
        joined = scratch.replace(
            pointers,
            pointers.join(min_parents, "node").join(grandparents, "parent", "left"),
        )
        if joined.filter("parent != least OR above IS NOT NULL").isEmpty():
            scratch.discard(joined)
            return min_parents.toDF("node", "component")
        next_edges = joined.selectExpr(
            "IF(parent = least, node, least) AS one", "coalesce(above, parent) AS other"
        )
        scratch.discard(min_parents)
        pointers = scratch.replace(joined, _canonicalize_edges(next_edges))


def with_component(
    df: DataFrame, key: str, components: DataFrame, output_column: str
) -> DataFrame:
    """Add the component id of ``key`` as ``output_column``. A node not connected to a smaller one gets its own id."""
    return df.join(components.toDF(key, output_column), key, "left").withColumn(
        output_column, coalesce(output_column, key)
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair of indices in the task-local union-find array ``roots``, in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter("one != other")
    return without_self_loops.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    ).distinct()
