"""Tests for nearest-neighbour search across multiple cells against a brute-force pairwise search."""

import re

import numpy as np
import pytest

from riskloom.operators import neighbours
from riskloom.operators.frames import create_small_df
from tests.support import collect_by_key, get_physical_plan

POINTS_SCHEMA = "id bigint, point array<bigint>, label int"


@pytest.mark.parametrize("cell_size", [8, 100])
def test_matches_brute_force_with_duplicate_coplanar_and_tied_points(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 150)
    points = np.random.default_rng(0).integers(20, size=(600, 3))
    points[::2, 0], points[::3] = 7, 5
    df = create_small_df(
        spark,
        [(i, point, i % 2) for i, point in enumerate(points.tolist())],
        POINTS_SCHEMA,
    )
    actual = collect_by_key(
        neighbours.nearest_neighbours(df, df.filter("id < 500"), 10, 3, cell_size), "id"
    )
    for i, point in enumerate(points):
        distances = ((points[:500] - point) ** 2).sum(axis=1).tolist()
        expected = sorted(
            (distance, j, j % 2) for j, distance in enumerate(distances) if j != i
        )
        assert [
            tuple(neighbour.values()) for neighbour in actual[i]["neighbours"]
        ] == expected[:10]


def test_query_rows_are_preserved_when_candidates_are_empty(spark):
    df = create_small_df(spark, [(1, [0, 0], 1)], POINTS_SCHEMA)
    assert (
        collect_by_key(neighbours.nearest_neighbours(df, df.limit(0), 3, 2), "id")[1][
            "neighbours"
        ]
        == []
    )


def test_neighbour_lists_are_not_materialized_or_shuffled(spark):
    df = create_small_df(
        spark, [(i, [i, i % 7], i % 2) for i in range(40)], POINTS_SCHEMA
    )
    plan = get_physical_plan(neighbours.nearest_neighbours(df, df, 3, 2, cell_size=8))
    node_columns = re.findall(
        r"^\(\d+\) (?:Exchange|Scan).*\n(.*)", plan, flags=re.MULTILINE
    )
    assert node_columns and not any(
        "neighbours" in columns or "buf" in columns for columns in node_columns
    )
